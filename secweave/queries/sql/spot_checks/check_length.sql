WITH counted AS (
    SELECT 'legacy_securities', 'length', unnest(['cusip', 'isin', 'base_currency']), unnest([
        count(*) FILTER (WHERE length(cusip) <> 9), count(*) FILTER (WHERE length(isin) <> 12),
        count(*) FILTER (WHERE length(base_currency) <> 3)
    ])
    FROM legacy_securities
)
FROM ${counted_checks}
