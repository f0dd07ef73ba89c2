WITH mart AS (SELECT SECURITY_ID AS sec_id FROM ${securities_mart}), sizes AS (
    SELECT (SELECT count(*) FROM mart) AS mart_rows, (SELECT count(*) FROM securities) AS source_rows,
           (SELECT count(*) FROM ${stage_securities}) AS staged_rows,
           (SELECT count(*) FROM securities ANTI JOIN mart USING (sec_id)) AS missing,
           (SELECT count(*) FROM mart ANTI JOIN securities USING (sec_id)) AS orphans
), results(check_name, left_rows, right_rows, failures) AS (
    SELECT 'mart_count_vs_source', mart_rows, source_rows, abs(mart_rows - source_rows) FROM sizes
    UNION ALL SELECT 'mart_count_vs_staging', mart_rows, staged_rows, abs(mart_rows - staged_rows) FROM sizes
    UNION ALL SELECT 'missing_in_mart', source_rows, mart_rows, missing FROM sizes
    UNION ALL SELECT 'orphans_in_mart', mart_rows, source_rows, orphans FROM sizes
)
SELECT *, if(failures = 0, 'pass', 'fail') AS status FROM results
