SELECT page_dt, n_links,
       median(n_links) OVER (ORDER BY page_dt ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING EXCLUDE CURRENT ROW)
         AS usual_links,
       CASE WHEN 3 * n_links < 2 * usual_links THEN 'short' WHEN 2 * n_links > 3 * usual_links THEN 'long' END AS kind
FROM (SELECT page_dt, count(DISTINCT pos) AS n_links FROM raw_links GROUP BY page_dt)
QUALIFY kind IS NOT NULL
