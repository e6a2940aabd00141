WITH islands AS (
  SELECT url, hed, page_dt, next_dt, ordinal - dense_rank() OVER (PARTITION BY url, hed ORDER BY page_dt) AS island
  FROM clean_links JOIN all_captures USING (page_dt)
)
SELECT url, hed, (row_number() OVER (PARTITION BY url, hed ORDER BY island))::INT AS run_number,
       min(page_dt) AS run_start, max(page_dt) AS run_end, count(DISTINCT page_dt) AS captures,
       arg_max_null(next_dt, page_dt) AS removed_at
FROM islands
GROUP BY url, hed, island
