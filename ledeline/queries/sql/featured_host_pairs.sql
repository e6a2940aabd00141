WITH shown AS (SELECT *, count(*) OVER (PARTITION BY host) AS captures FROM featured_hosts)
SELECT a.host AS host_a, b.host AS host_b, count(*) AS together, a.captures AS captures_a, b.captures AS captures_b,
       count(*) * (SELECT count(DISTINCT page_dt) FROM shown) / (a.captures * b.captures) AS lift,
       min(page_dt) AS first_together
FROM shown a JOIN shown b USING (page_dt)
WHERE a.host < b.host
GROUP BY a.host, b.host, a.captures, b.captures
HAVING together >= 3
