WITH filled(relation, names) AS (VALUES
    ('securities', ['sec_id']), ('asset_classes', ['asset_cls_code']), ('security_classifications', ['sec_id']),
    ('stage_securities', ['security_id', 'asset_class_code']),
    ('stage_asset_classes', ['asset_class_code', 'asset_class_name']),
    ('map_asset_classes', ['src_asset_class_code', 'tgt_asset_class', 'tgt_asset_class_code']),
    ('securities_mart', ['SECURITY_ID', 'SECURITY_NAME', 'ASSET_CLASS_CODE', 'ASSET_CLASS', 'SECURITY_TYPE'])
), tests(relation, kind, subject, texts, number) AS (
    VALUES ('map_asset_classes', 'accepted_values', 'mapping_method', ['DIRECT', 'PARENT_ROLLUP', 'FALLBACK'], 0),
           ('map_asset_classes', 'expression', 'mapping_method', ['FALLBACK'], 0),
           ('securities_mart', 'accepted_values', '_L1_MAPPING_METHOD', ['DIRECT', 'PARENT_ROLLUP', 'FALLBACK'], 0),
           ('securities_mart', 'not_empty', 'CUSIP', [], 0),
           ('securities_mart', 'equal_rowcount', '*', [], (SELECT count(*) FROM ${stage_securities}))
    UNION ALL SELECT 'securities_mart', * FROM ${target_code_checks}
    UNION ALL SELECT relation, 'not_null', unnest(names), [], 0 FROM filled
    UNION ALL SELECT relation, 'unique_keys', names[1], [], 0 FROM filled WHERE relation <> 'security_classifications'
), results AS (
    (WITH checked AS (FROM securities), checks AS (FROM tests WHERE relation = 'securities')
     SELECT 'securities' AS relation, * FROM ${judged_checks})
    UNION ALL
    (WITH checked AS (FROM asset_classes), checks AS (FROM tests WHERE relation = 'asset_classes')
     SELECT 'asset_classes', * FROM ${judged_checks})
    UNION ALL
    (WITH checked AS (FROM security_classifications), checks AS (FROM tests WHERE relation = 'security_classifications')
     SELECT 'security_classifications', * FROM ${judged_checks})
    UNION ALL
    (WITH checked AS ${stage_securities}, checks AS (FROM tests WHERE relation = 'stage_securities')
     SELECT 'stage_securities', * FROM ${judged_checks})
    UNION ALL
    (WITH checked AS ${stage_asset_classes}, checks AS (FROM tests WHERE relation = 'stage_asset_classes')
     SELECT 'stage_asset_classes', * FROM ${judged_checks})
    UNION ALL
    (WITH checked AS ${map_asset_classes}, checks AS (FROM tests WHERE relation = 'map_asset_classes')
     SELECT 'map_asset_classes', * REPLACE (if(kind = 'expression' AND failures > 0, 'warn', status) AS status)
     FROM ${judged_checks})
    UNION ALL
    (WITH checked AS ${securities_mart}, checks AS (FROM tests WHERE relation = 'securities_mart')
     SELECT 'securities_mart', * FROM ${judged_checks})
)
SELECT relation, kind, subject, status, failures FROM results
UNION ALL
SELECT relation, 'expression', subject, status, failures FROM results
WHERE (relation, kind, subject) = ('securities_mart', 'not_null', 'ASSET_CLASS_CODE')
