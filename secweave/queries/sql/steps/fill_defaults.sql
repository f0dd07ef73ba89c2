SELECT * REPLACE (ifnull(asset_class_code, 'OTHR') AS asset_class_code, ifnull(status, 'U') AS status)
FROM legacy_securities
