WITH counted AS (
    SELECT 'legacy_securities', 'max_share', 'security_id', (20 * (count(*) - count(security_id)) > count(*))::INTEGER
    FROM legacy_securities
)
SELECT *, (SELECT (count(*) - count(security_id)) / nullif(count(*), 0) FROM legacy_securities) AS share
FROM ${counted_checks}
