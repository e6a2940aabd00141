SELECT url, hed, count(*) AS appearances, min(page_dt) AS first_seen, max(page_dt) AS last_seen,
       appearances / (appearances + length(url) + length(hed)) AS count_share
FROM clean_links
GROUP BY url, hed
