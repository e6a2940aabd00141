-- Each distinct headline with its period and words. DuckDB lacks the two-character lower case of the dotted I.
SELECT hed, min(page_dt) AS first_seen, max(page_dt) AS last_seen,
       regexp_extract_all(lower(replace(hed, 'İ', 'i' || chr(775))), '[\pL\pN]+') AS terms
FROM raw_links
WHERE hed <> ''
GROUP BY hed
