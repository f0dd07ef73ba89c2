WITH moments AS (
    SELECT DISTINCT ON (security_id, updated_at) * FROM ${ranked_images} WHERE updated_at IS NOT NULL
    ORDER BY security_id, updated_at, age
), starts AS (
    FROM moments QUALIFY (asset_class_code, sub_asset_class_code, is_active) IS DISTINCT FROM
        lag((asset_class_code, sub_asset_class_code, is_active)) OVER (PARTITION BY security_id ORDER BY updated_at)
)
SELECT security_id, row_number() OVER periods::INTEGER AS version, asset_class_code, sub_asset_class_code, is_active,
       updated_at AS valid_from, lead(updated_at) OVER periods AS valid_to
FROM starts WINDOW periods AS (PARTITION BY security_id ORDER BY updated_at)
