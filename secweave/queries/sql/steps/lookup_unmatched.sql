SELECT security_id, asset_class_code, sub_asset_class_code
FROM ${stage_securities} ANTI JOIN class_crosswalk ON src_asset_class_code = asset_class_code
