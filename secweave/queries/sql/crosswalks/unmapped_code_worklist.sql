WITH used AS (
    SELECT unnest(['class', 'strategy']) AS level, unnest([asset_class_code, sub_asset_class_code]) AS code,
           is_active, market_cap
    FROM ${stage_securities}
), keys(level, code) AS (
    SELECT 'class', src_asset_class_code FROM class_crosswalk
    UNION SELECT 'strategy', src_strategy_code FROM strategy_crosswalk
)
SELECT level, code, count(*) AS row_count, count(*) FILTER (WHERE is_active) AS active_rows,
       sum(market_cap) AS market_cap,
       EXISTS (FROM keys WHERE keys.level = used.level AND upper(trim(keys.code)) = used.code) AS near_miss
FROM used ANTI JOIN keys USING (level, code) GROUP BY level, code
