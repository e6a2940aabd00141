WITH leads AS (
  SELECT page_dt, arg_min(url, pos) AS url, arg_min(hed, pos) AS hed FROM clean_links WHERE is_splash GROUP BY page_dt
), changes AS (
  SELECT * FROM leads QUALIFY url IS DISTINCT FROM lag(url) OVER (ORDER BY page_dt)
)
SELECT *, lag(url) OVER (ORDER BY page_dt) AS previous_url,
       date_sub('second', lag(page_dt) OVER (ORDER BY page_dt), page_dt) AS held_seconds
FROM changes
