-- Every crosswalk row, or else the fallback, that competes for a row of `placed`.
WITH tiered AS (
    SELECT *, CASE WHEN asset_class_code IN (SELECT src_asset_class_code FROM class_crosswalk) THEN 1
                   WHEN top_level_code IN (SELECT src_asset_class_code FROM class_crosswalk) THEN 2
                   ELSE 3 END AS tier
    FROM placed
)
SELECT tiered.* EXCLUDE (tier),
       if(tier = 3, 'Other / Unclassified', entry.tgt_asset_class) AS tgt_asset_class,
       if(tier = 3, 'OTHR', entry.tgt_asset_class_code) AS tgt_asset_class_code,
       ['DIRECT', 'PARENT_ROLLUP', 'FALLBACK'][tier] AS mapping_method,
       if(tier = 3, 99, entry.mapping_priority) AS mapping_priority
FROM tiered
LEFT JOIN class_crosswalk entry ON entry.src_asset_class_code = [asset_class_code, top_level_code][tier]
