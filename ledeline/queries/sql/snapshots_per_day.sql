WITH active AS (
  SELECT page_dt::DATE AS page_day, count(*) AS captures, min(page_dt) AS first_capture, max(page_dt) AS last_capture,
         max(date_sub('second', page_dt, next_dt)) FILTER (next_dt::DATE = page_dt::DATE) AS longest_gap_seconds
  FROM all_captures
  GROUP BY ALL
), calendar AS (
  SELECT unnest(generate_series(min(page_day), max(page_day), INTERVAL 1 DAY))::DATE AS page_day FROM active
)
SELECT page_day, coalesce(captures, 0) AS captures, first_capture, last_capture, longest_gap_seconds,
       (page_day - max(first_capture::DATE) OVER (ORDER BY page_day))::INT AS days_since_capture
FROM calendar LEFT JOIN active USING (page_day)
