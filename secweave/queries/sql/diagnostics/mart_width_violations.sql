WITH widths(column_name, declared_width, fixed) AS (VALUES
    ('SECURITY_ID', 50, false), ('CUSIP', 9, true), ('ISIN', 12, true), ('SEDOL', 7, true),
    ('TICKER_SYMBOL', 20, false),
    ('SECURITY_NAME', 100, false), ('SECURITY_DESCRIPTION', 255, false), ('ISSUER_NAME', 100, false),
    ('ASSET_CLASS_CODE', 10, false), ('ASSET_CLASS', 100, false), ('STRATEGY_CODE', 20, false),
    ('STRATEGY_DESCRIPTION', 255, false), ('SECURITY_TYPE', 20, false), ('BASE_CURRENCY', 3, true),
    ('COUNTRY_CODE', 2, true), ('STATUS', 1, true)
), lengths AS (
    FROM (SELECT length(COLUMNS(*)::VARCHAR) FROM ${securities_mart}) UNPIVOT (size FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, declared_width, max(size)::INTEGER AS longest,
       count(*) FILTER (WHERE size > declared_width) AS too_long,
       count(*) FILTER (WHERE fixed AND size < declared_width) AS too_short
FROM widths LEFT JOIN lengths USING (column_name) GROUP BY ALL
