WITH sightings AS (
  SELECT url, page_dt, bool_or(is_splash) AS led,
         page_dt > lag(page_dt) OVER (PARTITION BY url ORDER BY page_dt) + INTERVAL 3 HOUR AS after_gap
  FROM clean_links
  GROUP BY url, page_dt
)
SELECT url, min(page_dt) AS session_start, max(page_dt) AS session_end, count(*) AS captures,
       bool_or(led) AS reached_splash
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY url ORDER BY page_dt) AS spell FROM sightings)
GROUP BY url, spell
