-- The `status` values of `statuses`, tallied by all of its other columns.
WITH tallies AS (
    SELECT * EXCLUDE (status),
           count(*) FILTER (WHERE status IN ('pass', 'passed')) AS passed,
           count(*) FILTER (WHERE status IN ('fail', 'failed')) AS failed,
           count(*) FILTER (WHERE status = 'warn') AS warned,
           count(*) FILTER (WHERE ifnull(status, '') NOT IN ('pass', 'passed', 'fail', 'failed', 'warn')) AS errored,
           count(*) AS total
    FROM statuses GROUP BY ALL
)
SELECT *, if(failed + errored > 0, 'FAILED', 'PASSED') AS verdict FROM ${rated_tallies}
