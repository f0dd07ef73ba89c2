WITH counted AS (
    SELECT 'legacy_securities', 'accepted_values', unnest(['asset_class_code', 'status']), unnest([
        count(DISTINCT asset_class_code) FILTER (WHERE NOT list_contains(${target_class_codes}, asset_class_code)),
        count(DISTINCT status) FILTER (WHERE status NOT IN ('A', 'I', 'U'))
    ])
    FROM legacy_securities
)
FROM ${counted_checks}
