-- The hosts above the logo of each capture.
SELECT DISTINCT page_dt, host FROM clean_links WHERE (is_top OR is_splash) AND host <> 'BAD URL'
