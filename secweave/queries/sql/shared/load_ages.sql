-- The freshness of each `source_table` in `loads`, whose `times` are its load times as text, at `clock.moment`.
SELECT source_table, newest_loaded_at,
       date_diff('second', newest_loaded_at, moment) AS age_seconds,
       CASE WHEN age_seconds <= 24 * 3600 THEN 'pass' WHEN age_seconds <= 48 * 3600 THEN 'warn'
           ELSE 'fail' END AS status
FROM (
    SELECT source_table, moment, list_max([try_cast(trim(text) AS TIMESTAMP) FOR text IN times
        IF trim(text) SIMILAR TO '\d{4}-\d\d-\d\d ([01]?\d|2[0-3]):\d\d:\d\d']) AS newest_loaded_at
    FROM loads, clock
)
