FROM check_results QUALIFY rank() OVER (PARTITION BY book ORDER BY run_ts DESC, run_id DESC) = 1
