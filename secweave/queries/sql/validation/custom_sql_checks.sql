WITH staged AS ${stage_securities}, results(check_name, failures) AS (VALUES
    ('price_not_negative', (SELECT count(*) FROM staged WHERE latest_price < 0)),
    ('created_before_updated', (SELECT count(*) FROM staged WHERE created_at > updated_at)),
    ('coupon_has_maturity', (SELECT count(coupon_rate) FROM staged WHERE maturity_date IS NULL)),
    ('matured_but_active', (SELECT count(*) FROM staged WHERE is_active AND maturity_date < DATE '2026-03-02')),
    ('shared_isins', (SELECT count(*) FROM (
        SELECT isin FROM staged WHERE isin <> '' GROUP BY isin HAVING count(DISTINCT security_id) > 1))),
    ('days_priced_ahead', (
        SELECT max(if(price_date < DATE '2026-03-02', 0, price_date - DATE '2026-03-02')) FROM staged))
)
SELECT check_name, if(failures = 0, 'pass', 'fail') AS status, failures FROM results
UNION ALL SELECT 'missing_column', 'error', NULL
