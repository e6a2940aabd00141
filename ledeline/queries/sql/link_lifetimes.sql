SELECT url, hed, min(page_dt) AS first_seen, max(page_dt) AS last_seen,
       date_sub('second', first_seen, last_seen) AS span_seconds,
       count(*) AS appearances, count(DISTINCT page_dt) AS captures,
       count(DISTINCT page_dt) FILTER (is_top) AS top_captures,
       count(DISTINCT page_dt) FILTER (is_splash) AS splash_captures,
       min(pos) AS best_pos, date_sub('second', first_seen, min(page_dt) FILTER (is_splash)) AS seconds_to_splash
FROM clean_links
GROUP BY url, hed
