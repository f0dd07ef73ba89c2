WITH identifiers AS (
    SELECT security_id, kind, value FROM ${stage_securities} UNPIVOT (value FOR kind IN (cusip, isin, sedol))
    WHERE value <> ''
)
FROM ${identifier_faults} WHERE fault IS NOT NULL
