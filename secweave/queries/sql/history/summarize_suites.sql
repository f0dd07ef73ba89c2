WITH statuses AS (SELECT run_id, suite, status FROM check_results)
SELECT * EXCLUDE (pass_rate) FROM ${verdicts}
