SELECT DISTINCT year_half, page_dt, pos, url, hed, is_top, is_splash, host, contains(host, 'frontpage') AS is_self_link,
       host = 'BAD URL' AS bad_url, link_id, page_dt || '/' || pos AS link_instance_id
FROM clean_links JOIN counted_links USING (url, hed)
