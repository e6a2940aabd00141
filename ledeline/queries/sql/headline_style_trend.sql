WITH stripped AS (SELECT DISTINCT year_half, role, trim(hed, E' \t\r\n') AS hed FROM dated_links)
SELECT year_half, role, count(*) AS headlines, avg(length(hed)) AS mean_length, median(length(hed)) AS median_length,
       avg((hed = upper(hed) AND hed <> lower(hed))::INT) AS all_caps_share,
       avg(ends_with(hed, '...')::INT) AS ellipsis_share, avg(contains(hed, '?')::INT) AS question_share
FROM stripped
WHERE hed <> ''
GROUP BY year_half, role
