SELECT url, hed, min(page_dt) AS first_seen, max(page_dt) AS last_seen, count(*) AS appearances,
       count(DISTINCT page_dt) AS captures, bool_or(is_splash) AS ever_splash,
       count(DISTINCT (page_dt < '2010-07-01', page_dt < '2011-01-01'))::INT AS n_loads
FROM clean_links
GROUP BY url, hed
