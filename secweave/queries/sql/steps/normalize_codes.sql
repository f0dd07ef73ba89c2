SELECT security_id AS sec_id, cusip, isin, sedol, ticker, COLUMNS('_code$|_iso$') FROM ${stage_securities}
