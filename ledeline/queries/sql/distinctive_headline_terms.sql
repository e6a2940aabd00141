WITH words AS (
  SELECT year_half, unnest(list_distinct(terms)) AS term
  FROM (SELECT DISTINCT year_half, hed FROM dated_links) JOIN all_headlines USING (hed)
), scored AS (
  SELECT year_half, term, count(*) AS headlines, (count(*) OVER (PARTITION BY term))::INT AS half_years,
         headlines * ln((1 + (SELECT count(DISTINCT year_half) FROM words)) / half_years) AS score
  FROM words
  GROUP BY year_half, term
)
SELECT year_half, (row_number() OVER (PARTITION BY year_half ORDER BY round(score, 6) DESC, term))::INT AS term_rank,
       term, headlines, half_years, score
FROM scored
QUALIFY term_rank <= 20
