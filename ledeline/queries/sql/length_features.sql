SELECT url, hed, length(url)::INT AS url_length, length(hed)::INT AS hed_length,
       length(url) * length(hed) AS length_product
FROM counted_links
