WITH staged AS ${stage_securities}, offending(relation, column_name, value) AS (
    SELECT 'securities', 'status_flag', status_flag FROM securities WHERE status_flag NOT IN ('A', 'I')
    UNION ALL SELECT 'asset_classes', 'is_active', is_active FROM asset_classes WHERE is_active NOT IN ('Y', 'N')
    UNION ALL SELECT 'stage_securities', 'currency_iso', currency_iso FROM staged WHERE length(currency_iso) <> 3
    UNION ALL SELECT 'stage_securities', 'country_iso', country_iso FROM staged WHERE length(country_iso) <> 2
    UNION ALL SELECT 'securities_mart', 'ASSET_CLASS_CODE', ASSET_CLASS_CODE FROM ${securities_mart}
              WHERE NOT list_contains(${target_class_codes}, ASSET_CLASS_CODE)
)
SELECT *, count(*) AS row_count FROM offending GROUP BY ALL
