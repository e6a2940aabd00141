WITH clock AS (
  SELECT unnest(generate_series(date_trunc('hour', min(page_dt)), max(page_dt) + INTERVAL 6 HOUR, INTERVAL 1 HOUR))
           AS as_of
  FROM raw_links
), in_force AS (
  SELECT as_of, page_dt FROM clock ASOF JOIN all_captures ON as_of >= page_dt WHERE as_of <= page_dt + INTERVAL 6 HOUR
)
SELECT DISTINCT as_of, pos, page_dt, date_sub('second', page_dt, as_of) AS age_seconds, role, url, hed
FROM in_force JOIN dated_links USING (page_dt)
WHERE role <> 'body'
