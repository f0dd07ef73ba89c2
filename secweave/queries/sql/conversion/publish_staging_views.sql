WITH grown AS (
    WITH raw_records AS (SELECT NULL AS carried, * FROM securities UNION ALL FROM security_updates)
    FROM ${staged_records}
),
seen(phase, relation, key, loaded_at) AS (
    SELECT 'published', 'stage_securities', security_id, loaded_at FROM ${stage_securities}
    UNION ALL SELECT 'after_load', 'stage_securities', security_id, loaded_at FROM grown
    UNION ALL SELECT unnest(['published', 'after_load']), 'stage_asset_classes', asset_class_code, loaded_at
    FROM ${stage_asset_classes}
)
SELECT phase, relation, count(seen.phase) AS row_count, count(DISTINCT key) AS distinct_keys,
       count(seen.phase) - count(key) AS null_keys, max(loaded_at) AS newest_loaded_at
FROM (FROM (VALUES ('published'), ('after_load')) phases(phase),
           (VALUES ('stage_securities'), ('stage_asset_classes')) relations(relation))
LEFT JOIN seen USING (phase, relation)
GROUP BY ALL
