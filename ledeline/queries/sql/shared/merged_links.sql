-- The archive with every re-harvested capture replaced.
SELECT DISTINCT page_dt, pos, url, hed, is_top, is_splash, NULL::BIGINT AS run_id
FROM raw_links
WHERE page_dt NOT IN (SELECT page_dt FROM rerun_links)
UNION ALL
SELECT * FROM winning_reruns
