WITH RECURSIVE links AS (
  SELECT url, hed, min(page_dt) AS first_seen, max(page_dt) AS last_seen FROM clean_links GROUP BY url, hed
), ties AS (
  SELECT DISTINCT a.url, b.url AS other FROM links a JOIN links b USING (hed) WHERE length(hed) >= 20
), reach(url, source) AS (
  SELECT url, url FROM links
  UNION
  SELECT other, source FROM reach JOIN ties USING (url) WHERE source < other
)
SELECT url, hed, thread_url, count(*) OVER thread AS thread_links, count(DISTINCT url) OVER thread AS thread_urls,
       min(first_seen) OVER thread AS thread_start, max(last_seen) OVER thread AS thread_end
FROM links JOIN (SELECT url, min(source) AS thread_url FROM reach GROUP BY url) USING (url)
WINDOW thread AS (PARTITION BY thread_url)
