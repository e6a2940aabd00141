WITH pieces AS (
  SELECT DISTINCT clean_url AS url, host, split_part(stripped, '#', 1) AS address,
         rtrim(regexp_replace(split_part(address, '?', 1), '^[^/]*//[^/]*', ''), '/') AS path,
         [piece FOR piece IN string_split(regexp_replace(address, '^[^?]*\??', ''), '&')
          IF piece <> '' AND NOT starts_with(piece, 'utm_')] AS query
  FROM web_urls
  WHERE host <> 'BAD URL'
), sightings AS (
  SELECT regexp_replace(host, '^www\.', '') || path || if(len(query) = 0, '', '?' || array_to_string(query, '&'))
           AS article_key,
         url, page_dt, count(*) OVER (PARTITION BY url) AS shown
  FROM (SELECT DISTINCT url, page_dt FROM clean_links) JOIN pieces USING (url)
)
SELECT article_key, count(DISTINCT url) AS variants, count(DISTINCT page_dt) AS captures,
       first(url ORDER BY shown DESC, url) AS main_url
FROM sightings
GROUP BY article_key
HAVING variants > 1
