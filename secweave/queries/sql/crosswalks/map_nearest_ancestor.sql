SELECT DISTINCT ON (asset_class_code) asset_class_code,
       if(src_asset_class_code IS NULL, 'OTHR', entry.tgt_asset_class_code) AS tgt_asset_class_code,
       if(src_asset_class_code IS NULL, 'FALLBACK', if(closure.distance = 0, 'DIRECT', 'ANCESTOR')) AS mapping_method,
       src_asset_class_code AS via_code, if(src_asset_class_code IS NULL, NULL, closure.distance) AS distance
FROM ${taxonomy_closure} closure LEFT JOIN class_crosswalk entry ON src_asset_class_code = ancestor_code
ORDER BY asset_class_code, via_code IS NULL, closure.distance, mapping_priority, entry.tgt_asset_class_code, via_code
