SELECT run_id, index_day,
       'http://archive.example.com/data/' || strftime(index_day, '%Y/%m/%d') || '/index.htm?s=flag' AS index_url,
       'H' || if(month(index_day) <= 6, 1, 2) || 'Y' || year(index_day) AS year_half,
       'H' || if(month(index_day + 1) <= 6, 1, 2) || 'Y' || year(index_day + 1) AS next_year_half,
       index_day + 1 = until OR year_half <> next_year_half AS closes_batch
FROM requested_days
