-- The fetches of captures with the time in their name.
SELECT *, try_strptime(regexp_extract(url, '(?:^|/)(\d{8}_\d{6})\.htm$', 1), '%Y%m%d_%H%M%S') AS page_dt
FROM snapshot_pages
