WITH redone AS (
  SELECT page_dt, pos, is_top, is_splash, run_id
  FROM rerun_links JOIN harvest_runs USING (run_id)
  QUALIFY run_id = first_value(run_id) OVER (PARTITION BY page_dt::DATE ORDER BY started_at DESC, run_id DESC)
), archive AS (
  SELECT * FROM redone
  UNION
  SELECT page_dt, pos, is_top, is_splash, NULL
  FROM raw_links
  WHERE page_dt::DATE NOT IN (SELECT page_dt::DATE FROM redone)
)
SELECT page_dt::DATE AS page_day, 'H' || if(month(page_dt) <= 6, 1, 2) || 'Y' || year(page_dt) AS year_half, run_id,
       count(DISTINCT page_dt) AS captures, count(*) AS n_links,
       count(*) FILTER (is_top) AS top_links, count(*) FILTER (is_splash) AS splash_links
FROM archive
GROUP BY ALL
