WITH clock AS (SELECT TIMESTAMP '2026-03-02 12:00:00' AS moment),
loads(source_table, times) AS (VALUES
    ('securities', ARRAY(SELECT DISTINCT _loaded_at FROM securities)),
    ('asset_classes', ARRAY(SELECT DISTINCT _loaded_at FROM asset_classes)),
    ('security_classifications', ARRAY(SELECT DISTINCT _loaded_at FROM security_classifications))
)
FROM ${load_ages}
