SELECT DISTINCT clean_url AS url, host FROM web_urls
