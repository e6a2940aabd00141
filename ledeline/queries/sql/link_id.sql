SELECT url, hed, link_id FROM counted_links
