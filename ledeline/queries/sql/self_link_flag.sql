SELECT page_dt, pos, host, contains(host, 'frontpage') AS is_self_link FROM clean_links
