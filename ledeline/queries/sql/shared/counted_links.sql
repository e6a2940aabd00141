-- Each distinct link with its id, appearances and model vector.
SELECT url, hed,
       sha256(strlen(hed) || ':' || hed || url)[:32] AS link_id,
       count(*) AS appearances,
       appearances / (appearances + length(url) + length(hed)) AS count_share,
       length(url) / (appearances + length(url) + length(hed)) AS url_share,
       length(hed) / (appearances + length(url) + length(hed)) AS hed_share
FROM clean_links
GROUP BY url, hed
