WITH shown AS (
  SELECT ordinal, url, hed, min(pos) AS pos FROM clean_links JOIN all_captures USING (page_dt) GROUP BY ALL
), compared AS (
  SELECT ordinal, pos, old_pos
  FROM shown FULL JOIN (SELECT ordinal + 1 AS ordinal, url, hed, pos AS old_pos FROM shown) USING (ordinal, url, hed)
)
SELECT page_dt, previous_dt, count(pos) FILTER (old_pos IS NULL) AS added,
       count(old_pos) FILTER (pos IS NULL) AS removed, count(pos = old_pos) AS kept,
       count(*) FILTER (pos <> old_pos) AS moved
FROM all_captures LEFT JOIN compared USING (ordinal)
GROUP BY ALL
