SELECT page_dt, pos, winners.run_id,
       CASE WHEN o.is_top IS NULL THEN 'added' WHEN n.is_top IS NULL THEN 'removed' ELSE 'changed' END AS difference,
       o.url AS old_url, n.url AS new_url, o.hed AS old_hed, n.hed AS new_hed,
       o.is_top AS old_is_top, n.is_top AS new_is_top, o.is_splash AS old_is_splash, n.is_splash AS new_is_splash
FROM (SELECT DISTINCT * FROM raw_links) o
FULL JOIN winning_reruns n USING (page_dt, pos)
JOIN (SELECT DISTINCT page_dt, run_id FROM winning_reruns) winners USING (page_dt)
WHERE (o.url, o.hed, o.is_top, o.is_splash) IS DISTINCT FROM (n.url, n.hed, n.is_top, n.is_splash)
