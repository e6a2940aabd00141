SELECT coalesce(year_half, 'ALL') AS year_half, coalesce(host, 'ALL') AS host, coalesce(role, 'ALL') AS role,
       count(*) AS appearances, count(DISTINCT (url, hed)) AS n_links, count(DISTINCT page_dt) AS captures
FROM clean_links c
GROUP BY CUBE (c.year_half, c.host, c.role)
HAVING appearances > 0
