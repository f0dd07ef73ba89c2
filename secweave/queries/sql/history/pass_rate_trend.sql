SELECT book, run_ts, run_id, passed, total, pass_rate,
       (pass_rate - lag(pass_rate) OVER (PARTITION BY book ORDER BY run_ts, run_id))::DECIMAL(4, 1) AS rate_change
FROM ${summarize_overall}
