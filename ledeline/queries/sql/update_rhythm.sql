WITH events AS (
  SELECT 'capture' AS kind, page_dt FROM all_captures
  UNION ALL SELECT 'url', min(page_dt) FROM clean_links GROUP BY url
  UNION ALL SELECT 'splash', min(page_dt) FROM clean_links WHERE is_splash GROUP BY url
), week AS (SELECT (n // 24 + 1)::INT AS weekday, (n % 24)::INT AS hour_of_day FROM range(168) t(n))
SELECT weekday, hour_of_day, count(*) FILTER (kind = 'capture') AS captures, count(*) FILTER (kind = 'url') AS new_urls,
       count(*) FILTER (kind = 'splash') AS new_splash_urls, new_urls / nullif(captures, 0) AS new_per_capture
FROM week LEFT JOIN events ON isodow(page_dt) = weekday AND hour(page_dt) = hour_of_day
GROUP BY weekday, hour_of_day
