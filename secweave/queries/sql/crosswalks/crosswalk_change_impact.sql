SELECT DISTINCT SECURITY_ID AS security_id, _SRC_ASSET_CLASS_CODE AS src_asset_class_code,
       was.ASSET_CLASS_CODE AS old_class_code, becomes.ASSET_CLASS_CODE AS new_class_code,
       was.STRATEGY_CODE AS old_strategy_code, becomes.STRATEGY_CODE AS new_strategy_code,
       was._L1_MAPPING_METHOD AS old_l1_method, becomes._L1_MAPPING_METHOD AS new_l1_method
FROM (SELECT DISTINCT COLUMNS('SECURITY_ID|CLASS_CODE|STRATEGY_CODE|_L1') FROM ${securities_mart}) was
JOIN (SELECT DISTINCT COLUMNS('SECURITY_ID|CLASS_CODE|STRATEGY_CODE|_L1') FROM ${crosswalk_refresh}) becomes
USING (SECURITY_ID, _SRC_ASSET_CLASS_CODE)
WHERE old_class_code IS DISTINCT FROM new_class_code OR old_strategy_code IS DISTINCT FROM new_strategy_code
