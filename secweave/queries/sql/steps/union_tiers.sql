SELECT security_id, asset_class_code, sub_asset_class_code,
       if(src_strategy_code IS NULL, 'OTHR_DEF', tgt_strategy_code) AS tgt_strategy_code,
       if(src_strategy_code IS NULL, 'Other - Unclassified', tgt_strategy_desc) AS tgt_strategy_desc
FROM ${stage_securities} LEFT JOIN strategy_crosswalk ON src_strategy_code = sub_asset_class_code
