-- The checks that the mart holds only the target's codes.
VALUES ('accepted_values', 'ASSET_CLASS_CODE', ${target_class_codes}, 0),
       ('accepted_values', 'SECURITY_TYPE', ARRAY(SELECT security_type FROM ${security_types}) || ['OTHER'], 0),
       ('accepted_values', 'STATUS', ['A', 'I', 'U'], 0)
