SELECT tgt_asset_class_code, mapping_priority, src_asset_class_code,
       row_number() OVER (PARTITION BY tgt_asset_class_code ORDER BY mapping_priority, src_asset_class_code)::INTEGER
           AS default_rank
FROM class_crosswalk WHERE tgt_asset_class_code IS NOT NULL
