-- The rows of `staged` in the mart's layout. Rows share a strategy within their `scope` and id.
WITH class_map AS ${map_asset_classes}, strategy AS ${chosen_strategies}
SELECT s.scope, s.security_id AS SECURITY_ID, cusip AS CUSIP, isin AS ISIN, sedol AS SEDOL, ticker AS TICKER_SYMBOL,
       security_name AS SECURITY_NAME, security_description AS SECURITY_DESCRIPTION, issuer AS ISSUER_NAME,
       if(fill_unknown AND mapping_method IS NULL, 'OTHR', class_map.tgt_asset_class_code) AS ASSET_CLASS_CODE,
       if(fill_unknown AND mapping_method IS NULL, 'Other / Unclassified', tgt_asset_class) AS ASSET_CLASS,
       tgt_strategy_code AS STRATEGY_CODE, tgt_strategy_desc AS STRATEGY_DESCRIPTION,
       ifnull(types.security_type, 'OTHER') AS SECURITY_TYPE, currency_iso AS BASE_CURRENCY,
       country_iso AS COUNTRY_CODE,
       maturity_date AS MATURITY_DATE, coupon_rate AS COUPON_RATE, latest_price AS PRICE, price_date AS PRICE_DATE,
       market_cap AS MARKET_CAP, if(is_active IS NULL, 'U', if(is_active, 'A', 'I')) AS STATUS,
       ifnull(mapping_method, if(fill_unknown, 'FALLBACK', NULL)) AS _L1_MAPPING_METHOD,
       strategy_mapping_method AS _L2_MAPPING_METHOD, s.asset_class_code AS _SRC_ASSET_CLASS_CODE,
       TIMESTAMPTZ '2026-03-02 12:00:00+00' AS _TRANSFORMATION_TS
FROM staged s
LEFT JOIN ${security_types} types USING (security_type_code)
LEFT JOIN class_map ON class_map.src_asset_class_code = s.asset_class_code
LEFT JOIN strategy ON strategy.scope = s.scope AND strategy.security_id = s.security_id
