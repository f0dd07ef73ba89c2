WITH classes AS ${cleaned_classes}, dangling(reference, value) AS (
    SELECT 'security_class', asset_class_code FROM ${stage_securities} ANTI JOIN classes USING (asset_class_code)
    WHERE asset_class_code <> ''
    UNION ALL
    SELECT 'class_parent', parent_class_code FROM classes child
    ANTI JOIN classes parent ON parent.asset_class_code = child.parent_class_code WHERE parent_class_code <> ''
    UNION ALL
    SELECT 'classified_security', sec_id FROM security_classifications ANTI JOIN securities USING (sec_id)
    WHERE sec_id IS NOT NULL
)
SELECT *, count(*) AS row_count FROM dangling GROUP BY ALL
