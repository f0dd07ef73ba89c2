WITH counted AS (
    SELECT 'legacy_securities', 'row_count', '*', (count(*) NOT BETWEEN 1 AND 100000)::INTEGER FROM legacy_securities
)
FROM ${counted_checks}
