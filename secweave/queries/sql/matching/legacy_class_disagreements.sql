WITH mapped AS (
    FROM (SELECT DISTINCT SECURITY_ID, _SRC_ASSET_CLASS_CODE AS src_asset_class_code, _L1_MAPPING_METHOD AS l1_method,
                 ASSET_CLASS_CODE AS mart_class_code FROM ${securities_mart})
    QUALIFY count(*) OVER (PARTITION BY SECURITY_ID) = 1
), chosen AS (
    FROM (SELECT DISTINCT security_id, upper(trim(asset_class_code)) AS legacy_class_code FROM legacy_securities)
    WHERE legacy_class_code <> '' QUALIFY count(*) OVER (PARTITION BY security_id) = 1
)
SELECT src_asset_class_code, l1_method, mart_class_code, legacy_class_code, count(*) AS support,
       sum(count(*)) OVER (PARTITION BY src_asset_class_code)::BIGINT AS security_count
FROM mapped JOIN chosen USING (security_id) WHERE src_asset_class_code <> ''
GROUP BY src_asset_class_code, l1_method, mart_class_code, legacy_class_code
QUALIFY support > 1 AND 2 * support > security_count AND legacy_class_code IS DISTINCT FROM mart_class_code
