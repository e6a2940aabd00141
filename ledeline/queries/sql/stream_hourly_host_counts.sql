SELECT date_trunc('hour', page_dt) AS hour_start, host, count(*) AS appearances,
       count(*) FILTER (is_top) AS top_appearances, count(*) FILTER (is_splash) AS splash_appearances,
       min(pos) AS best_pos
FROM (SELECT DISTINCT * FROM clean_links WHERE host <> 'BAD URL')
GROUP BY ALL
