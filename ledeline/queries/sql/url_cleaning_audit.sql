SELECT url AS raw_url,
       CASE WHEN clean_url IS NULL THEN 'dropped'
            WHEN regexp_matches(url, '^(hhttp|tp|p)://') THEN 'repaired'
            WHEN starts_with(url, ' ') OR ends_with(url, ' ') THEN 'trimmed'
            ELSE 'kept' END AS action,
       clean_url, host, count(*) AS n_rows, min(page_dt) AS first_seen, max(page_dt) AS last_seen
FROM raw_links LEFT JOIN web_urls ON url = raw_url
WHERE url IS NOT NULL AND (action <> 'kept' OR host = 'BAD URL')
GROUP BY ALL
