SELECT update_id, security_id, updated_at,
       lag(tgt_asset_class_code) OVER (PARTITION BY security_id ORDER BY updated_at, update_id) AS old_class_code,
       tgt_asset_class_code AS new_class_code
FROM ${staged_messages} JOIN ${map_asset_classes} ON src_asset_class_code = asset_class_code
WHERE security_id IS NOT NULL AND updated_at IS NOT NULL AND tgt_asset_class_code IS NOT NULL
QUALIFY old_class_code <> new_class_code
