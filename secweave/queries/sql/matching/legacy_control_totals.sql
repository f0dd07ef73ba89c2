WITH records AS (
    SELECT side, ifnull(upper(trim(asset_class_code)), '') AS asset_class_code,
           ifnull(upper(trim(base_currency)), '') AS base_currency, price
    FROM (SELECT 'legacy' AS side, * FROM legacy_securities
          UNION ALL BY NAME SELECT 'mart' AS side, * FROM ${securities_mart})
)
SELECT asset_class_code, base_currency,
       count(*) FILTER (WHERE side = 'mart') AS mart_rows, count(*) FILTER (WHERE side = 'legacy') AS legacy_rows,
       ifnull(sum(price) FILTER (WHERE side = 'mart'), 0) AS mart_price_total,
       ifnull(sum(price) FILTER (WHERE side = 'legacy'), 0) AS legacy_price_total,
       mart_rows = legacy_rows AND 100 * abs(mart_price_total - legacy_price_total) <= mart_rows AS balanced
FROM records GROUP BY asset_class_code, base_currency
