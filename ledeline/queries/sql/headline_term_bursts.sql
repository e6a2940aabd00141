WITH days AS (
  SELECT first_seen::DATE AS page_day, count(*) AS day_total, row_number() OVER (ORDER BY page_day) AS turn,
         (sum(count(*)) OVER (ORDER BY page_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))::BIGINT AS base_total
  FROM all_headlines
  GROUP BY page_day
), counted AS (
  SELECT page_day, term, count(*) AS headlines
  FROM (SELECT first_seen::DATE AS page_day, unnest(list_distinct(terms)) AS term FROM all_headlines)
  GROUP BY page_day, term
)
SELECT page_day, term, headlines, day_total, coalesce(sum(headlines) OVER base, 0)::BIGINT AS base_headlines, base_total,
       (headlines / day_total) / ((base_headlines + 1) / (base_total + 1)) AS ratio
FROM counted JOIN days USING (page_day)
WINDOW base AS (PARTITION BY term ORDER BY turn RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING)
QUALIFY headlines >= 5 AND headlines * (base_total + 1) >= 5 * day_total * (base_headlines + 1)
