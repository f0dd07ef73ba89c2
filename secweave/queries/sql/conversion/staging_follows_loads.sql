WITH delivered AS (FROM ${plain_fields} JOIN feed_files USING (file_name, feed))
SELECT 'first_load' AS phase, * FROM (
    WITH loaded AS (FROM delivered WHERE delivered_at < TIMESTAMP '2026-03-16 00:00:00') FROM ${classes_after_loads}
)
UNION ALL
SELECT 'second_load', * FROM (WITH loaded AS (FROM delivered) FROM ${classes_after_loads})
