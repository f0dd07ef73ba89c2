-- The raw taxonomy after the `latest` deliveries.
FROM memory.main.asset_classes
ANTI JOIN (FROM latest WHERE feed = 'asset_classes') ON key = upper(trim(asset_cls_code))
UNION ALL
SELECT f[1], f[2], f[3], f[4], f[5], f[6], f[7], f[8], f[9] FROM latest WHERE feed = 'asset_classes'
