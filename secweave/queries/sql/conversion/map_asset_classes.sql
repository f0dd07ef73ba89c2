WITH placed AS ${stage_asset_classes}
SELECT DISTINCT ON (asset_class_code)
       COLUMNS('^(asset_class_code|asset_class_name|top_level_.*|hierarchy_path)$') AS 'src_\1',
       tgt_asset_class, tgt_asset_class_code, mapping_method, mapping_priority,
       TIMESTAMPTZ '2026-03-02 12:00:00+00' AS mapped_at
FROM ${class_candidates}
ORDER BY asset_class_code, mapping_priority, tgt_asset_class_code, tgt_asset_class,
         asset_class_name, top_level_code, top_level_name, hierarchy_path, mapping_method
