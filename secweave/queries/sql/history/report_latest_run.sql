WITH statuses AS (SELECT book, run_id, run_ts, status FROM ${results_latest})
FROM ${verdicts}
