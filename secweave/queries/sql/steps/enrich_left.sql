SELECT security_id, asset_class_code, src_hierarchy_path, tgt_strategy_code
FROM ${stage_securities}
LEFT JOIN ${map_asset_classes} ON src_asset_class_code = asset_class_code
LEFT JOIN ${map_strategies} USING (security_id)
