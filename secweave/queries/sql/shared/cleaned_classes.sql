-- The taxonomy cleaned row for row.
WITH trimmed AS (SELECT trim(COLUMNS(*)), '\d{4}-\d\d-\d\d ([01]?\d|2[0-3]):\d\d:\d\d' AS a_time FROM asset_classes)
SELECT upper(asset_cls_code) AS asset_class_code, asset_cls_name AS asset_class_name,
       asset_cls_desc AS asset_class_description, upper(parent_cls_code) AS parent_class_code,
       try_cast(if(hierarchy_level SIMILAR TO '[+-]?\d+', hierarchy_level, NULL) AS INTEGER) AS hierarchy_level,
       upper(is_active) IS NOT DISTINCT FROM 'Y' AS is_active,
       try_cast(if(create_ts SIMILAR TO a_time, create_ts, NULL) AS TIMESTAMP) AS created_at,
       try_cast(if(modify_ts SIMILAR TO a_time, modify_ts, NULL) AS TIMESTAMP) AS updated_at,
       try_cast(if(_loaded_at SIMILAR TO a_time, _loaded_at, NULL) AS TIMESTAMP) AS loaded_at
FROM trimmed
