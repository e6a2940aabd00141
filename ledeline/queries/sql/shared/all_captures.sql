-- Every capture with its number and its neighbours in time.
SELECT *, row_number() OVER in_order AS ordinal, lag(page_dt) OVER in_order AS previous_dt,
       lead(page_dt) OVER in_order AS next_dt
FROM (SELECT DISTINCT page_dt, year_half, half FROM dated_links)
WINDOW in_order AS (ORDER BY page_dt)
