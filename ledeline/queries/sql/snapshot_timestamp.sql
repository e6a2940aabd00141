SELECT fetch_id, url, page_dt FROM named_fetches
