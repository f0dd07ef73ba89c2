SELECT security_id AS sec_id, security_description FROM ${stage_securities}
