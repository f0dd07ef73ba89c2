-- Master rows and messages with an id; `age` numbers each id's images from the newest.
SELECT *, row_number() OVER (
    PARTITION BY security_id
    ORDER BY updated_at DESC NULLS LAST, loaded_at DESC NULLS LAST, update_id DESC NULLS LAST,
             cusip, isin, sedol, ticker, security_name, security_description, issuer, security_type_code,
             asset_class_code, sub_asset_class_code, sector_code, currency_iso, country_iso, maturity_date,
             coupon_rate, latest_price, price_date, market_cap, is_active, created_at
) AS age
FROM (FROM ${stage_securities} UNION ALL BY NAME FROM ${staged_messages})
WHERE security_id IS NOT NULL
