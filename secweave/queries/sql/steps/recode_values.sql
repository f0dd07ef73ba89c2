SELECT security_id, security_type_code, ifnull(security_type, 'OTHER') AS security_type
FROM ${stage_securities} LEFT JOIN ${security_types} USING (security_type_code)
