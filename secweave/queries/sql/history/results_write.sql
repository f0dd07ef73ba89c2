SELECT book, run_ts, run_id, count(*) AS result_count FROM check_results GROUP BY ALL
