-- The flattened taxonomy with its securities counted, once the `loaded` lines are appended to the raw tables.
WITH securities AS (
    SELECT asset_cls_code FROM memory.main.securities UNION ALL SELECT f[9] FROM loaded WHERE feed = 'securities'
),
asset_classes AS (
    FROM memory.main.asset_classes
    UNION ALL SELECT f[1], f[2], f[3], f[4], f[5], f[6], f[7], f[8], f[9] FROM loaded WHERE feed = 'asset_classes'
),
counts AS (SELECT upper(trim(asset_cls_code)) AS asset_class_code, count(*) AS held FROM securities GROUP BY ALL)
SELECT asset_class_code, top_level_code, hierarchy_path, resolved_depth, ifnull(held, 0) AS security_count
FROM ${stage_asset_classes} LEFT JOIN counts USING (asset_class_code)
