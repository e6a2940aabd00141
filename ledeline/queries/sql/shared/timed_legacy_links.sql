-- The old link rows with their text times read.
SELECT * EXCLUDE (page_dt), page_dt AS spelling,
       if(regexp_full_match(page_dt, ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})? *')
            AND NOT starts_with(trim(page_dt, ' '), '0000'),
          try_cast(trim(page_dt, ' ') AS TIMESTAMP), NULL) AS page_dt
FROM legacy_links
