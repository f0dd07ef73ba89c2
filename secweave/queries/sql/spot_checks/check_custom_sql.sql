WITH counted AS (
    SELECT 'security_classifications', 'custom_sql', '*', count(sec_id) FROM (
        SELECT sec_id, classification_scheme
        FROM security_classifications GROUP BY ALL HAVING count(*) - count(end_dt) > 1
    )
)
FROM ${counted_checks}
