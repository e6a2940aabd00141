WITH batches AS (
  SELECT 'raw' AS batch, * FROM raw_links
  UNION ALL BY NAME SELECT 'legacy' AS batch, * FROM timed_legacy_links
  UNION ALL BY NAME SELECT 'rerun' AS batch, * FROM rerun_links
)
SELECT batch, run_id, page_dt, pos, url, hed, is_top, is_splash,
       page_dt IS NOT NULL AND count(DISTINCT batch) OVER (PARTITION BY page_dt) > 1 AS in_other_batch
FROM batches
