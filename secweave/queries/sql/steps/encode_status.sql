SELECT security_id, is_active, if(is_active IS NULL, 'U', if(is_active, 'A', 'I')) AS status FROM ${stage_securities}
