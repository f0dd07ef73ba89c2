-- The strategies of each target class, numbered from its default.
SELECT tgt_asset_class_code,
       row_number() OVER (PARTITION BY tgt_asset_class_code
                          ORDER BY mapping_priority, tgt_strategy_code, tgt_strategy_desc)::INTEGER AS default_rank,
       tgt_strategy_code, tgt_strategy_desc, mapping_priority
FROM strategy_crosswalk WHERE tgt_asset_class_code IS NOT NULL
