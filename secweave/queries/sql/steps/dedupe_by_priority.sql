SELECT DISTINCT ON (src_asset_class_code) * EXCLUDE (src_asset_class_desc) FROM class_crosswalk
ORDER BY src_asset_class_code, mapping_priority, tgt_asset_class_code, tgt_asset_class
