SELECT url, page_dt, octet_length(html) AS n_bytes, sha256(html) AS sha256,
       contains(html::VARCHAR, 'logo.gif') AS has_content
FROM named_fetches
WHERE octet_length(html) > 0 AND page_dt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
