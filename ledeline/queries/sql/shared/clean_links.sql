-- The link rows after cleaning, with their host.
SELECT page_dt, pos, clean_url AS url, coalesce(hed, '') AS hed, is_top, is_splash, host, year_half, half, role
FROM dated_links JOIN web_urls ON url = raw_url
