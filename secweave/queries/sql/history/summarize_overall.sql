WITH statuses AS (SELECT book, run_ts, run_id, status FROM check_results)
FROM ${verdicts}
