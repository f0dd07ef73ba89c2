SELECT asset_class_code, parent_class_code, asset_class_name, top_level_code, top_level_name, hierarchy_path,
       resolved_depth
FROM ${stage_asset_classes}
