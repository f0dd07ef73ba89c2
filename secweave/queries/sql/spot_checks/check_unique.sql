WITH counted AS (
    SELECT 'security_updates', 'unique', 'update_id', count(*) - count(DISTINCT update_id) FROM security_updates
    UNION ALL
    SELECT 'legacy_securities', 'unique', 'security_id', count(security_id)
    FROM (SELECT security_id FROM legacy_securities GROUP BY ALL HAVING count(*) > 1)
)
FROM ${counted_checks}
