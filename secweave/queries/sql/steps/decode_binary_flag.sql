SELECT asset_cls_code, is_active, upper(trim(is_active)) IS NOT DISTINCT FROM 'Y' AS in_use FROM asset_classes
