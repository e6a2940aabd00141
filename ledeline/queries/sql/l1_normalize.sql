SELECT url, hed, count_share, url_share, hed_share FROM counted_links
