WITH ranked AS (
  SELECT half, year_half, host, count(DISTINCT url) AS n_urls, count(DISTINCT url) FILTER (is_splash) AS splash_urls,
         (row_number() OVER (PARTITION BY half ORDER BY n_urls DESC, host))::INT AS host_rank,
         n_urls / sum(n_urls) OVER (PARTITION BY half) AS share
  FROM clean_links
  WHERE host <> 'BAD URL' AND NOT contains(host, 'frontpage')
  GROUP BY half, year_half, host
)
SELECT r.year_half, r.host_rank, r.host, r.n_urls, r.splash_urls, r.share, p.host_rank AS previous_rank
FROM ranked r LEFT JOIN ranked p ON p.host = r.host AND p.half = r.half - 1
WHERE r.host_rank <= 20
