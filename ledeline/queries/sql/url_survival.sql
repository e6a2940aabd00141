WITH urls AS (
  SELECT bool_or(is_top OR is_splash) AS featured, date_sub('minute', min(page_dt), max(page_dt)) AS stay_minutes,
         max(page_dt) AS last_seen
  FROM clean_links
  GROUP BY url
), steps AS (
  SELECT featured, stay_minutes, (sum(count(*)) OVER (PARTITION BY featured ORDER BY stay_minutes DESC))::BIGINT AS at_risk,
         count(*) FILTER (next_dt <= last_seen + INTERVAL 6 HOUR) AS ended, count(*) - ended AS censored
  FROM urls JOIN all_captures ON page_dt = last_seen
  GROUP BY featured, stay_minutes
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY featured ORDER BY stay_minutes) AS survival FROM steps
