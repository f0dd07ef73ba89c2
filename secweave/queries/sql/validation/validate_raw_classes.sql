WITH checked AS (FROM asset_classes), checks(kind, subject, texts, number) AS (
    VALUES ('not_null', 'asset_cls_code', [], 0), ('unique', 'asset_cls_code', [], 0),
           ('accepted_values', 'is_active', ['Y', 'N'], 0)
    UNION ALL
    SELECT 'exists', unnest(['asset_cls_code', 'asset_cls_name', 'parent_cls_code', 'hierarchy_level']), [], 0
)
FROM ${judged_checks}
