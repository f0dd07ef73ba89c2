SELECT security_id, src_strategy_code, tgt_asset_class_code, tgt_strategy_code,
       (SELECT min(tgt_asset_class_code) FROM strategy_crosswalk WHERE tgt_strategy_code = mapped.tgt_strategy_code)
           AS strategy_class_code
FROM ${map_strategies} mapped ANTI JOIN strategy_crosswalk USING (tgt_asset_class_code, tgt_strategy_code)
WHERE strategy_mapping_method = 'DIRECT'
  AND security_id IS NOT NULL AND tgt_asset_class_code IS NOT NULL AND tgt_strategy_code IS NOT NULL
