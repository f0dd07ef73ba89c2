WITH raw_records AS (SELECT securities AS carried, * FROM securities), examined AS (
    SELECT security_id AS sec_id,
           unnest(['maturity_dt', 'coupon_rate', 'price_amt', 'price_dt', 'mkt_cap_amt',
                   'create_ts', 'modify_ts', '_loaded_at']) AS column_name,
           unnest([carried.maturity_dt, carried.coupon_rate, carried.price_amt, carried.price_dt, carried.mkt_cap_amt,
                   carried.create_ts, carried.modify_ts, carried._loaded_at]) AS raw_value,
           unnest([maturity_date IS NULL, coupon_rate IS NULL, latest_price IS NULL, price_date IS NULL,
                   market_cap IS NULL, created_at IS NULL, updated_at IS NULL, loaded_at IS NULL]) AS lost
    FROM ${staged_records}
)
SELECT sec_id, column_name, raw_value FROM examined WHERE lost AND raw_value IS NOT NULL
