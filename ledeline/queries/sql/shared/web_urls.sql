-- Each harvested spelling of a web url, with its cleaned form and host. DuckDB lacks the full lower case of the dotted I.
WITH repaired AS (
  SELECT DISTINCT url AS raw_url, trim(regexp_replace(url, '^(hhttp|tp|p)://', 'http://'), ' ') AS clean_url
  FROM raw_links
  WHERE NOT starts_with(url, 'mailto:') AND NOT starts_with(url, 'javascript') AND url <> '<A HREF='
), parts AS (
  SELECT *,
         regexp_replace(clean_url, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS stripped,
         regexp_extract(stripped, '://([^/?#]*)', 1) AS authority,
         string_split(authority, '@')[-1] AS server,
         regexp_extract(server, '^(\[[^\]]*\]|[^:]*)') AS server_name
  FROM repaired
)
SELECT raw_url, clean_url, stripped,
       if(regexp_matches(stripped, '(?i)^(https?|ftp)://')
            AND len(string_split(authority, '@')) <= 2
            AND regexp_full_match(server[length(server_name) + 1:], '(:[0-9]*)?'),
          lower(replace(server_name, 'İ', 'i' || chr(775))), 'BAD URL') AS host
FROM parts
