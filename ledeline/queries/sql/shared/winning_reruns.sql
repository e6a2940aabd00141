-- The latest version of each re-harvested capture.
SELECT DISTINCT page_dt, pos, url, hed, is_top, is_splash, run_id
FROM rerun_links
QUALIFY run_id = first_value(run_id) OVER (PARTITION BY page_dt ORDER BY harvested_at DESC, run_id DESC)
