SELECT * EXCLUDE (feed, tgt_asset_class) RENAME (src_code AS src_strategy_code, src_desc AS src_strategy_desc)
FROM ${load_crosswalk_files} WHERE feed = 'strategy_crosswalk'
