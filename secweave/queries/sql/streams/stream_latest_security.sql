SELECT DISTINCT ON (security_id)
       security_id, update_id, asset_class_code, sub_asset_class_code, latest_price, price_date,
       is_active, updated_at, count(*) OVER (PARTITION BY security_id) AS message_count
FROM ${staged_messages} WHERE security_id IS NOT NULL
ORDER BY security_id, updated_at DESC NULLS LAST, loaded_at DESC NULLS LAST, update_id DESC
