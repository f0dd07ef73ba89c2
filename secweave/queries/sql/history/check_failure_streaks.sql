SELECT book, suite, check_name, min_by(run_ts, place) AS started_at, min_by(run_id, place) AS first_run_id,
       count(*) AS bad_runs, last(next_ts ORDER BY place) AS fixed_at
FROM (
    SELECT *, row_number() OVER runs AS place, lead(run_ts) OVER runs AS next_ts, sum(good::INTEGER) OVER runs AS streak
    FROM ${check_states}
    WINDOW runs AS (PARTITION BY book, suite, check_name ORDER BY run_ts, run_id)
)
WHERE NOT good GROUP BY book, suite, check_name, streak
