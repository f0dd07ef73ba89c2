WITH RECURSIVE classes AS ${cleaned_classes}, walks AS (
    SELECT classes AS node, [asset_class_code] AS codes, [asset_class_name] AS names
    FROM classes WHERE ifnull(parent_class_code, '') = ''
    UNION ALL
    SELECT classes, codes || [asset_class_code], names || [asset_class_name]
    FROM walks JOIN classes ON nullif(parent_class_code, '') = codes[-1]
    WHERE asset_class_code IS NULL OR NOT list_contains(codes, asset_class_code)
)
SELECT node.* EXCLUDE (created_at, updated_at, loaded_at), codes[1] AS top_level_code, names[1] AS top_level_name,
       if(list_count(names) = len(names), array_to_string(names, ' > '), NULL) AS hierarchy_path,
       len(codes)::INTEGER AS resolved_depth, node.created_at, node.updated_at, node.loaded_at
FROM walks
