-- The old link rows in the current schema; the unusable ones have a reason and no position.
WITH judged AS (
  SELECT * REPLACE (coalesce(hed, '') AS hed),
         CASE WHEN page_dt IS NULL THEN 'bad_time'
              WHEN url IS NULL OR url = '' THEN 'no_url'
              WHEN is_top IS NULL OR is_splash IS NULL THEN 'no_flag' END AS reject_reason
  FROM timed_legacy_links
)
SELECT page_dt, if(reject_reason IS NULL, row_number() OVER on_page - 1, NULL)::INT AS pos,
       url, hed, is_top, is_splash, reject_reason
FROM judged
WINDOW on_page AS (PARTITION BY page_dt, reject_reason ORDER BY __index_level_0__, url, hed, is_top, is_splash)
