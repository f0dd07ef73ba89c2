SELECT legacy_id, asset_class_code, mapping_priority, tgt_strategy_code, tgt_strategy_desc
FROM legacy_securities LEFT JOIN ${ranked_strategies} ON tgt_asset_class_code = asset_class_code AND default_rank = 1
