-- The staged form of `raw_records`, whose column `carried` is passed through.
WITH trimmed AS (
    SELECT carried, sec_id, trim(COLUMNS(* EXCLUDE (carried, sec_id))) FROM raw_records
), spellings AS (
    SELECT '\d{4}-\d\d-\d\d' AS a_date,
           '\d{4}-\d\d-\d\d ([01]?\d|2[0-3]):\d\d:\d\d' AS a_time,
           '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AS a_number
)
SELECT carried, sec_id AS security_id,
       upper(cusip_num) AS cusip, upper(isin_code) AS isin, upper(sedol_code) AS sedol, upper(ticker_sym) AS ticker,
       sec_name AS security_name, ifnull(sec_desc, sec_name) AS security_description, issuer_name AS issuer,
       upper(sec_type_code) AS security_type_code, upper(asset_cls_code) AS asset_class_code,
       upper(sub_asset_cls_code) AS sub_asset_class_code, upper(sector_code) AS sector_code,
       upper(currency_code) AS currency_iso, upper(country_code) AS country_iso,
       try_cast(if(maturity_dt SIMILAR TO a_date, maturity_dt, NULL) AS DATE) AS maturity_date,
       try_cast(if(coupon_rate SIMILAR TO a_number, coupon_rate, NULL) AS DECIMAL(10, 6)) AS coupon_rate,
       try_cast(if(price_amt SIMILAR TO a_number, price_amt, NULL) AS DECIMAL(18, 6)) AS latest_price,
       try_cast(if(price_dt SIMILAR TO a_date, price_dt, NULL) AS DATE) AS price_date,
       try_cast(if(mkt_cap_amt SIMILAR TO a_number, mkt_cap_amt, NULL) AS DECIMAL(20, 2)) AS market_cap,
       MAP {'A': true, 'I': false}[upper(status_flag)] AS is_active,
       try_cast(if(create_ts SIMILAR TO a_time, create_ts, NULL) AS TIMESTAMP) AS created_at,
       try_cast(if(modify_ts SIMILAR TO a_time, modify_ts, NULL) AS TIMESTAMP) AS updated_at,
       try_cast(if(_loaded_at SIMILAR TO a_time, _loaded_at, NULL) AS TIMESTAMP) AS loaded_at
FROM trimmed, spellings
