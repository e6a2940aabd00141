SELECT fetch_id, index_day, 'H' || if(month(index_day) <= 6, 1, 2) || 'Y' || year(index_day) AS year_half
FROM index_pages
