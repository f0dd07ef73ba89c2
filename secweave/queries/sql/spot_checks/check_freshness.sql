WITH clock AS (SELECT TIMESTAMP '2026-04-06 12:00:00' AS moment),
loads AS (
    SELECT 'security_updates' AS source_table, ARRAY(SELECT DISTINCT _loaded_at FROM security_updates) AS times
)
SELECT * EXCLUDE (source_table) FROM ${load_ages}
