SELECT *, (
    SELECT count(*) FROM ${map_strategies} mapped
    WHERE default_rank = 1 AND strategy_mapping_method = 'ASSET_CLASS_DEFAULT'
      AND mapped.tgt_asset_class_code = ranked.tgt_asset_class_code
) AS securities_defaulted
FROM ${ranked_strategies} ranked
