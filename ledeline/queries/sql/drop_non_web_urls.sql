SELECT * FROM raw_links WHERE url IN (SELECT raw_url FROM web_urls)
