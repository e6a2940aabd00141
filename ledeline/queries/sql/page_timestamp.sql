SELECT spelling, count(*) AS n_rows, page_dt FROM timed_legacy_links GROUP BY ALL
