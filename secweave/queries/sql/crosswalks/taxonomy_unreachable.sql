WITH links AS ${class_links}, closure AS ${taxonomy_closure}, cyclic AS (
    SELECT code FROM links JOIN closure ON asset_class_code = parent AND ancestor_code = code
), lost AS (SELECT code FROM links EXCEPT SELECT asset_class_code FROM ${stage_asset_classes})
SELECT code AS asset_class_code,
       CASE WHEN code IN (FROM cyclic) THEN 'in_cycle'
            WHEN code IN (SELECT code FROM links WHERE NOT is_class) THEN 'missing_parent'
            WHEN code IN (SELECT asset_class_code FROM closure WHERE ancestor_code IN (FROM cyclic)) THEN 'below_cycle'
            ELSE 'below_missing_parent' END AS reason,
       (SELECT count(*) FROM ${stage_securities} held WHERE held.asset_class_code = code) AS security_count
FROM lost
