WITH worded AS (SELECT hed, first_seen, list_distinct(terms) AS words FROM all_headlines WHERE len(words) >= 4)
SELECT a.hed AS hed_a, b.hed AS hed_b,
       len(list_intersect(a.words, b.words)) / len(list_distinct(a.words || b.words)) AS similarity,
       date_sub('second', a.first_seen, b.first_seen) AS seconds_apart
FROM worded a JOIN worded b ON b.first_seen BETWEEN a.first_seen AND a.first_seen + INTERVAL 48 HOUR
WHERE (a.first_seen, a.hed) < (b.first_seen, b.hed) AND similarity >= 0.6
