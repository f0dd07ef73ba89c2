WITH statuses AS (SELECT run_id, category, status FROM ${categorize_checks})
SELECT run_id, category, passed, total - passed AS failed, total, pass_rate FROM ${verdicts} ORDER BY run_id, category
