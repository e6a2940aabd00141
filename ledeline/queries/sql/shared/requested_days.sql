-- Every day of every harvest request.
SELECT run_id, page_limit, until, (since + unnest(range(until - since))::INT) AS index_day
FROM (SELECT *, coalesce(start_date, DATE '2001-11-18') AS since, coalesce(end_date, started_at::DATE) AS until
      FROM harvest_runs)
