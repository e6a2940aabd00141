SELECT page_dt, pos, url, host = 'BAD URL' AS bad_url FROM clean_links
