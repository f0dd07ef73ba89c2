WITH counted AS (
    SELECT 'securities', 'missing_keys', 'sec_id', count(*)
    FROM securities ANTI JOIN legacy_securities ON security_id = sec_id
)
SELECT *, (SELECT count(*) FROM securities) AS left_rows, (SELECT count(*) FROM legacy_securities) AS right_rows
FROM ${counted_checks}
