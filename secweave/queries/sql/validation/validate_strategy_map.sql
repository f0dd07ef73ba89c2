WITH checked AS ${map_strategies}, checks(kind, subject, texts, number) AS (
    VALUES ('unique', 'security_id', [], 0),
           ('accepted_values', 'strategy_mapping_method', ['DIRECT', 'ASSET_CLASS_DEFAULT', 'FALLBACK'], 0)
    UNION ALL
    SELECT 'not_null', unnest(['security_id', 'tgt_strategy_code', 'tgt_strategy_desc']), [], 0
)
FROM ${judged_checks}
