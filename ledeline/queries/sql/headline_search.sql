WITH corpus AS (
  SELECT *, count(*) OVER () AS total, len(terms) / avg(len(terms)) OVER () AS relative_length FROM all_headlines
), found AS (
  SELECT hed, term, count(*) AS repeats, count(*) OVER (PARTITION BY term) AS holders
  FROM (SELECT hed, unnest(terms) AS term FROM corpus)
  WHERE term IN ('bridge', 'storm', 'warning')
  GROUP BY hed, term
), scored AS (
  SELECT hed,
         sum(ln(1 + (total - holders + 0.5) / (holders + 0.5))
               * 2.2 * repeats / (repeats + 1.2 * (0.25 + 0.75 * relative_length))) AS score,
         first_seen, last_seen
  FROM found JOIN corpus USING (hed)
  GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY round(score, 6) DESC, hed))::INT AS hit_rank, * FROM scored QUALIFY hit_rank <= 100
