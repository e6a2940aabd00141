WITH places AS (SELECT *, count(*) AS copies FROM dated_links GROUP BY ALL),
sized AS (
  SELECT *, count(*) OVER (PARTITION BY page_dt) AS size, bool_or(is_splash) OVER (PARTITION BY page_dt) AS has_splash
  FROM places
)
SELECT year_half, sum(copies)::BIGINT AS n_rows, sum(copies - 1)::BIGINT AS extra_copies,
       count(*) FILTER (url IS NULL OR url = '') AS no_url,
       count(*) FILTER (hed IS NULL) AS no_hed,
       count(*) FILTER (is_top AND is_splash) AS both_roles,
       count(*) FILTER (page_dt < '2001-11-18') AS too_early,
       count(DISTINCT page_dt) AS captures,
       count(DISTINCT page_dt) FILTER (size < 17) AS thin_captures,
       count(DISTINCT page_dt) FILTER (NOT has_splash) AS splashless_captures,
       extra_copies + no_url + no_hed + both_roles + too_early = 0 AS passed
FROM sized
GROUP BY year_half
