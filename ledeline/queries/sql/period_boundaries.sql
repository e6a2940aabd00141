SELECT run_id, page_limit, 'H' || if(month(index_day) <= 6, 1, 2) || 'Y' || year(index_day) AS year_half,
       min(index_day) AS first_day, max(index_day) AS last_day
FROM requested_days
GROUP BY ALL
