-- Whether each check was good in each run that contains it.
SELECT book, suite, check_name, run_ts, run_id, bool_and(ifnull(status, '') IN ('pass', 'passed')) AS good
FROM check_results GROUP BY ALL
