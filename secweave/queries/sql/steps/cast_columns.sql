SELECT security_id AS sec_id, maturity_date, coupon_rate, latest_price, price_date, market_cap, COLUMNS('_at$')
FROM ${stage_securities}
