SELECT year_half, page_dt, pos, url, hed, is_top, is_splash FROM dated_links
