WITH raw_records AS (SELECT * RENAME (file_name AS carried) FROM ${load_security_feed})
SELECT * RENAME (carried AS file_name) FROM ${staged_records}
