SELECT update_id, security_id, updated_at,
       lag(latest_price) OVER (PARTITION BY security_id ORDER BY updated_at, update_id) AS previous_price,
       latest_price, latest_price::DOUBLE / previous_price::DOUBLE AS ratio
FROM ${staged_messages}
WHERE security_id IS NOT NULL AND updated_at IS NOT NULL AND latest_price > 0
QUALIFY 2 * latest_price::DECIMAL(38, 6) >= 3 * previous_price::DECIMAL(38, 6)
     OR 2 * previous_price::DECIMAL(38, 6) >= 3 * latest_price::DECIMAL(38, 6)
