SELECT page_dt, count(*) AS n_rows, count(DISTINCT pos) AS n_links,
       count(DISTINCT pos) FILTER (is_top) AS top_links, count(DISTINCT pos) FILTER (is_splash) AS splash_links,
       count(DISTINCT url) AS distinct_urls, count(DISTINCT pos) FILTER (hed IS NULL OR hed = '') AS blank_heds
FROM raw_links
GROUP BY page_dt
