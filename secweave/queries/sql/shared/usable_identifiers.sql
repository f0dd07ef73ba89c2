-- Each usable identifier that a staged row with an id holds.
SELECT DISTINCT security_id, kind, value FROM ${stage_securities} UNPIVOT (value FOR kind IN (cusip, isin, sedol))
WHERE security_id IS NOT NULL AND value SIMILAR TO '[A-Z0-9]+' AND replace(value, value[1], '') <> ''
  AND length(value) = MAP {'cusip': 9, 'isin': 12, 'sedol': 7}[kind]
