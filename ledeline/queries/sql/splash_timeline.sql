WITH splashes AS (
  SELECT page_dt, list_sort(list(DISTINCT [url, coalesce(hed, '')])) AS links,
         arg_min(url, pos) AS url, arg_min(coalesce(hed, ''), pos) AS hed
  FROM raw_links
  WHERE is_splash AND url IS NOT NULL
  GROUP BY page_dt
), stretches AS (
  SELECT *, ordinal - row_number() OVER (PARTITION BY links ORDER BY page_dt) AS stretch
  FROM all_captures LEFT JOIN splashes USING (page_dt)
)
SELECT min(page_dt) AS started_at, max(page_dt) AS last_seen, arg_max_null(next_dt, page_dt) AS replaced_at,
       count(*) AS captures, coalesce(len(links), 0)::INT AS n_links,
       arg_min(url, page_dt) AS url, arg_min(hed, page_dt) AS hed
FROM stretches
GROUP BY links, stretch
