WITH durations AS (
  SELECT page_dt, date_trunc('month', page_dt)::DATE AS month_start,
         least(coalesce(date_sub('second', page_dt, next_dt), 0), 21600) AS lasted,
         sum(lasted) OVER (PARTITION BY month_start) AS month_lasted
  FROM all_captures
), shown AS (
  SELECT page_dt, host, bool_or(is_top) AS in_top, bool_or(is_splash) AS in_splash
  FROM clean_links
  WHERE host <> 'BAD URL'
  GROUP BY page_dt, host
)
SELECT month_start, host, sum(lasted)::BIGINT AS page_seconds, sum(if(in_top, lasted, 0))::BIGINT AS top_seconds,
       sum(if(in_splash, lasted, 0))::BIGINT AS splash_seconds, page_seconds / nullif(min(month_lasted), 0) AS page_share
FROM shown JOIN durations USING (page_dt)
GROUP BY month_start, host
