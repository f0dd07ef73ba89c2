-- Each change message once, staged.
WITH raw_records AS (SELECT DISTINCT * RENAME (update_id AS carried) FROM security_updates)
SELECT * RENAME (carried AS update_id) FROM ${staged_records}
