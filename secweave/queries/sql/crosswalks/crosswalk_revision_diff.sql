WITH was AS ${dedupe_by_priority},
becomes AS (WITH class_crosswalk AS (FROM class_crosswalk_revised) FROM ${dedupe_by_priority})
SELECT src_asset_class_code,
       CASE WHEN was.src_asset_class_code IS NULL THEN 'added' WHEN becomes.src_asset_class_code IS NULL THEN 'removed'
            WHEN was.tgt_asset_class_code IS DISTINCT FROM becomes.tgt_asset_class_code THEN 'retargeted'
            WHEN was.tgt_asset_class IS DISTINCT FROM becomes.tgt_asset_class THEN 'relabelled' END AS change,
       was.tgt_asset_class_code AS old_class_code, becomes.tgt_asset_class_code AS new_class_code,
       was.tgt_asset_class AS old_class, becomes.tgt_asset_class AS new_class
FROM was FULL JOIN becomes USING (src_asset_class_code)
WHERE change IS NOT NULL AND src_asset_class_code IS NOT NULL
