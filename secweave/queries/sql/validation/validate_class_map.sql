WITH checked AS ${map_asset_classes}, checks(kind, subject, texts, number) AS (
    VALUES ('unique', 'src_asset_class_code', [], 0), ('max_share', 'mapping_method', ['FALLBACK'], 20),
           ('accepted_values', 'mapping_method', ['DIRECT', 'PARENT_ROLLUP', 'FALLBACK'], 0)
    UNION ALL
    SELECT 'not_null', unnest(['src_asset_class_code', 'tgt_asset_class', 'tgt_asset_class_code']), [], 0
)
SELECT *, if(kind = 'max_share', (SELECT avg((mapping_method = 'FALLBACK')::INTEGER) FROM checked), NULL) AS share
FROM ${judged_checks}
