SELECT wanted.column_name, expected_type, column_type AS actual_type,
       if(contains(column_type, upper(expected_type)), 'pass', 'fail') AS status
FROM (VALUES ('security_id', 'varchar'), ('LATEST_PRICE', 'decimal'), ('market_cap', 'DECIMAL(20,2)'),
             ('coupon_rate', 'double'), ('price_date', 'date'), ('maturity_date', 'timestamp'), ('is_active', 'bool'),
             ('loaded_at', 'timestamp'), ('rating', 'varchar')) wanted(column_name, expected_type)
LEFT JOIN (DESCRIBE FROM ${stage_securities}) actual ON actual.column_name = lower(wanted.column_name)
