WITH members AS (
    SELECT DISTINCT ifnull(ASSET_CLASS_CODE, 'NONE') AS asset_class_code,
           ifnull(_L1_MAPPING_METHOD, 'NONE') AS l1_method,
           ifnull(_L2_MAPPING_METHOD, 'NONE') AS l2_method, SECURITY_ID AS security_id
    FROM ${securities_mart} WHERE SECURITY_ID IS NOT NULL
)
SELECT asset_class_code, l1_method, l2_method,
       row_number() OVER (stratum ORDER BY sha256(security_id))::INTEGER AS sample_rank,
       security_id, count(*) OVER stratum AS stratum_size
FROM members WINDOW stratum AS (PARTITION BY asset_class_code, l1_method, l2_method)
QUALIFY sample_rank <= 25
