WITH placed AS (SELECT asset_class_code, top_level_code FROM ${stage_asset_classes})
SELECT * EXCLUDE (mapping_method) FROM ${class_candidates} WHERE mapping_method = 'PARENT_ROLLUP'
