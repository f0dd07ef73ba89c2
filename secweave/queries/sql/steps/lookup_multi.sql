SELECT security_id, asset_class_code, sub_asset_class_code, tgt_asset_class_code, tgt_strategy_code, tgt_strategy_desc
FROM ${lookup_direct} JOIN ${map_asset_classes} ON src_asset_class_code = asset_class_code
