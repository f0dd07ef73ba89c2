WITH counted AS (
    SELECT 'legacy_securities', 'expression', 'price', count(*) FROM legacy_securities WHERE status = 'A' AND price <= 0
)
FROM ${counted_checks}
