WITH checked AS ${securities_mart}, checks(kind, subject, texts, number) AS (
    VALUES ('unique', 'SECURITY_ID', [], 0),
           ('no_leakage', 'ASSET_CLASS', ['EQ_DOM', 'FI_GOV', 'ALT_HF', 'sec_', 'cls_'], 0),
           ('no_leakage', 'SECURITY_TYPE', ['EQ', 'FI', 'ALT', 'BOND', 'STK'], 0)
    UNION ALL ${target_code_checks}
    UNION ALL
    SELECT 'not_null', unnest(['SECURITY_ID', 'SECURITY_NAME', 'ASSET_CLASS_CODE', 'SECURITY_TYPE']), [], 0
    UNION ALL
    SELECT 'exists', unnest(['SECURITY_ID', 'CUSIP', 'ISIN', 'ASSET_CLASS_CODE', 'ASSET_CLASS', 'STRATEGY_CODE',
                             'STRATEGY_DESCRIPTION', 'SECURITY_TYPE', 'STATUS']), [], 0
)
FROM ${judged_checks}
