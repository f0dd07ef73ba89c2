WITH classes AS ${stage_asset_classes}, findings AS (
    SELECT asset_class_code, min(resolved_depth) AS min_depth, max(resolved_depth) AS max_depth,
           bool_or(hierarchy_level IS DISTINCT FROM resolved_depth) AS level_mismatch,
           count(DISTINCT top_level_code) > 1 AS several_roots, count(hierarchy_path) < count(*) AS null_path,
           bool_or(is_active AND resolved_depth > 1 AND NOT EXISTS (
               FROM classes parent WHERE parent.is_active AND parent.asset_class_code = child.parent_class_code
           )) AS active_under_inactive
    FROM classes child WHERE asset_class_code IS NOT NULL GROUP BY asset_class_code
)
SELECT asset_class_code, fault, min_depth, max_depth
FROM findings UNPIVOT (applies FOR fault IN (level_mismatch, several_roots, null_path, active_under_inactive))
WHERE applies
