SELECT date_trunc('hour', updated_at) AS window_start, count(*) AS message_count,
       count(*) - count(security_id) AS null_ids, count(*) FILTER (WHERE length(currency_iso) <> 3) AS bad_currencies,
       count(*) FILTER (WHERE loaded_at > updated_at + INTERVAL 24 HOUR) AS late_messages,
       count(*) FILTER (WHERE ifnull(mapping_method, 'FALLBACK') = 'FALLBACK') AS unmapped,
       5 * unmapped > message_count AS alert
FROM ${staged_messages} LEFT JOIN ${map_asset_classes} ON src_asset_class_code = asset_class_code
WHERE updated_at IS NOT NULL GROUP BY window_start
