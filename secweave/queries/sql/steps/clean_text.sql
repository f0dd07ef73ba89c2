SELECT security_id AS sec_id, security_name, issuer FROM ${stage_securities}
