WITH relations(layer, relation, keys) AS (VALUES
    ('crosswalks', 'class_crosswalk', ARRAY(SELECT #1 FROM class_crosswalk)),
    ('crosswalks', 'strategy_crosswalk', ARRAY(SELECT #1 FROM strategy_crosswalk)),
    ('staging', 'stage_securities', ARRAY(SELECT #1 FROM ${stage_securities})),
    ('staging', 'stage_asset_classes', ARRAY(SELECT #1 FROM ${stage_asset_classes})),
    ('mappings', 'map_asset_classes', ARRAY(SELECT #1 FROM ${map_asset_classes})),
    ('mappings', 'map_strategies', ARRAY(SELECT #1 FROM ${map_strategies})),
    ('marts', 'securities_mart', ARRAY(SELECT #1 FROM ${securities_mart}))
)
SELECT layer, relation, len(keys) AS row_count, len(list_distinct(keys)) AS distinct_keys,
       len(keys) - list_count(keys) AS null_keys
FROM relations
