SELECT DISTINCT page_dt, pos, page_dt || '/' || pos AS link_instance_id FROM clean_links
