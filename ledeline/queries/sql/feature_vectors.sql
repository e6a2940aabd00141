SELECT url, hed, [appearances, length(url), length(hed)] AS features FROM counted_links
