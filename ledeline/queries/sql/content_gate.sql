SELECT fetch_id, page_dt, octet_length(html)::INT AS n_bytes
FROM named_fetches
WHERE contains(html::VARCHAR, 'logo.gif')
