SELECT link_id, page_dt, pos, appearances FROM clean_links JOIN counted_links USING (url, hed)
