-- The harvested rows with their half-year, as a label and as a number that sorts by time, and their role.
SELECT *,
       'H' || if(month(page_dt) <= 6, 1, 2) || 'Y' || year(page_dt) AS year_half,
       year(page_dt) * 2 + if(month(page_dt) <= 6, 0, 1) AS half,
       CASE WHEN is_splash THEN 'splash' WHEN is_top THEN 'top' ELSE 'body' END AS role
FROM raw_links
