-- The target's security type for each source type code.
SELECT security_type, unnest(codes) AS security_type_code
FROM (VALUES ('EQUITY', ['EQ', 'EQUITY', 'STK']), ('FIXED_INCOME', ['FI', 'BOND', 'FIXED']),
             ('OPTION', ['OPT', 'OPTION']), ('FUTURE', ['FUT', 'FUTURE']), ('CASH_EQUIV', ['CASH', 'MM']),
             ('CONVERTIBLE', ['CONV', 'CONVERT']), ('PREFERRED', ['PREF', 'PFD']),
             ('ALTERNATIVE', ['ALT', 'ALTERNATIVE'])) AS types(security_type, codes)
