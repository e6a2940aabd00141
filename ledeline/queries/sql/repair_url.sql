SELECT raw_url, clean_url AS url FROM web_urls
