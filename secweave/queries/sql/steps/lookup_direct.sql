SELECT security_id, asset_class_code, sub_asset_class_code, tgt_strategy_code, tgt_strategy_desc
FROM ${stage_securities} JOIN strategy_crosswalk ON src_strategy_code = sub_asset_class_code
