WITH counted AS (
    SELECT 'legacy_securities', 'orphan_keys', 'security_id', count(*)
    FROM legacy_securities ANTI JOIN securities ON security_id = sec_id
)
SELECT *, (SELECT count(*) FROM legacy_securities) AS left_rows, (SELECT count(*) FROM securities) AS right_rows
FROM ${counted_checks}
