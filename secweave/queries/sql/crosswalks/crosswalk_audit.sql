WITH entries AS (
    SELECT 'class_crosswalk' AS crosswalk, src_asset_class_code AS src_code, src_asset_class_desc AS description,
           [tgt_asset_class_code, tgt_asset_class] AS targets, mapping_priority AS priority,
           src_asset_class_code IN (SELECT upper(trim(asset_cls_code)) FROM asset_classes) AS in_use
    FROM class_crosswalk
    UNION ALL
    SELECT 'strategy_crosswalk', src_strategy_code, src_strategy_desc,
           [tgt_asset_class_code, tgt_strategy_code, tgt_strategy_desc], mapping_priority,
           src_strategy_code IN (SELECT upper(trim(sub_asset_cls_code)) FROM securities)
    FROM strategy_crosswalk
), findings AS (
    SELECT crosswalk, src_code, count(*) AS entries,
           ifnull(src_code = '' OR src_code <> upper(trim(src_code)), true) AS bad_key,
           NOT bad_key AND bool_or(in_use) IS NOT TRUE AS unused,
           bool_or(list_count(targets) < len(targets)) AS null_target,
           bool_or(NOT list_contains(${target_class_codes}, targets[1])) AS invalid_class,
           count(priority) < count(*) AS null_priority,
           count(DISTINCT targets) FILTER (WHERE place = 1) > 1 AS tie,
           count(DISTINCT (description, targets, priority)) < count(*) AS repeated
    FROM (SELECT *, rank() OVER (PARTITION BY crosswalk, src_code ORDER BY priority) AS place FROM entries)
    GROUP BY crosswalk, src_code
)
SELECT crosswalk, src_code, fault, entries
FROM findings UNPIVOT (applies FOR fault IN (bad_key, unused, null_target, invalid_class, null_priority, tie, repeated))
WHERE applies
