SELECT SECURITY_ID AS security_id, ASSET_CLASS_CODE AS asset_class_code, STRATEGY_CODE AS strategy_code,
       if(reason IS NULL, 'published', 'quarantine') AS destination, reason
FROM (
    SELECT *, CASE WHEN SECURITY_ID IS NULL THEN 'null_id'
                   WHEN count(*) OVER (PARTITION BY SECURITY_ID) > 1 THEN 'repeated_id'
                   WHEN SECURITY_NAME IS NULL THEN 'null_name'
                   WHEN ASSET_CLASS_CODE IS NULL OR ASSET_CLASS IS NULL THEN 'null_class'
                   WHEN NOT list_contains(${target_class_codes}, ASSET_CLASS_CODE) THEN 'invalid_class'
                   WHEN CUSIP = '' THEN 'empty_cusip' END AS reason
    FROM ${securities_mart}
)
