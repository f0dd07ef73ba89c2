WITH placed AS (
    SELECT DISTINCT asset_class_code, top_level_code FROM ${stage_asset_classes} WHERE asset_class_code IS NOT NULL
)
SELECT asset_class_code AS src_asset_class_code,
       row_number() OVER (PARTITION BY asset_class_code
                          ORDER BY mapping_priority, tgt_asset_class_code, tgt_asset_class, top_level_code)::INTEGER
           AS candidate_rank,
       top_level_code AS src_top_level_code, mapping_method, tgt_asset_class_code, tgt_asset_class, mapping_priority
FROM ${class_candidates}
