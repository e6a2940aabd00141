WITH halves AS (
  SELECT year_half, count(*) AS size, row_number() OVER (ORDER BY min(half)) AS turn FROM all_captures GROUP BY year_half
), shares AS (
  SELECT turn, url, hed, count(DISTINCT page_dt) / min(size) AS share
  FROM clean_links JOIN halves USING (year_half)
  GROUP BY turn, url, hed
)
SELECT year_half, url, hed,
       CASE WHEN share >= 0.5 AND old_share >= 0.5 THEN 'kept' WHEN share >= 0.5 THEN 'added' ELSE 'dropped' END AS status,
       coalesce(share, 0) AS presence, if(turn = 1, NULL, coalesce(old_share, 0)) AS previous_presence
FROM shares
FULL JOIN (SELECT turn + 1 AS turn, url, hed, share AS old_share FROM shares) USING (turn, url, hed)
JOIN halves USING (turn)
WHERE share >= 0.5 OR old_share >= 0.5
