WITH records AS (
    SELECT side, security_id, price,
           [nullif(upper(trim(text)), '') FOR text IN [cusip, isin, asset_class_code, base_currency, status]]
               || [maturity_date::VARCHAR, price::VARCHAR] AS texts
    FROM (SELECT 'legacy' AS side, * FROM legacy_securities
          UNION ALL BY NAME SELECT 'mart' AS side, * FROM ${securities_mart})
    QUALIFY count(*) OVER (PARTITION BY side, security_id) = 1
), compared AS (
    SELECT security_id, abs(ours.price::DECIMAL(38, 6) - theirs.price) <= 0.01 AS prices_agree,
           unnest(['cusip', 'isin', 'asset_class_code', 'base_currency', 'status', 'maturity_date', 'price']) AS field,
           unnest(ours.texts) AS mart_value, unnest(theirs.texts) AS legacy_value
    FROM records ours JOIN records theirs USING (security_id) WHERE ours.side = 'mart' AND theirs.side = 'legacy'
)
SELECT security_id, field,
       CASE WHEN legacy_value IS NULL THEN 'only_mart' WHEN mart_value IS NULL THEN 'only_legacy'
           ELSE 'differs' END AS kind,
       mart_value, legacy_value
FROM compared WHERE mart_value IS DISTINCT FROM legacy_value AND (field <> 'price' OR prices_agree IS NOT TRUE)
