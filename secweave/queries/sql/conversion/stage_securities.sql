WITH raw_records AS (SELECT NULL AS carried, * FROM securities)
SELECT * EXCLUDE (carried) FROM ${staged_records}
