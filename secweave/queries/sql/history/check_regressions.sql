WITH aged AS (
    SELECT *, if(good, 'good', 'bad') AS state,
           dense_rank() OVER (PARTITION BY book ORDER BY run_ts DESC, run_id DESC) AS age
    FROM ${check_states}
), runs AS (
    SELECT book, max(run_id) FILTER (WHERE age = 2) AS previous_run_id,
           max(run_id) FILTER (WHERE age = 1) AS latest_run_id
    FROM aged GROUP BY book HAVING max(age) > 1
)
SELECT book, suite, check_name, previous_run_id, latest_run_id,
       ifnull(previous.state, 'absent') AS previous_state, ifnull(latest.state, 'absent') AS latest_state
FROM (FROM aged WHERE age = 2) previous
FULL JOIN (FROM aged WHERE age = 1) latest USING (book, suite, check_name)
JOIN runs USING (book)
WHERE previous_state <> latest_state
