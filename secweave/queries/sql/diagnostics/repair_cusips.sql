WITH guesses AS (
    SELECT security_id, cusip, isin,
           if(cusip SIMILAR TO '\d{1,8}' AND cusip NOT SIMILAR TO '0+', lpad(cusip, 9, '0'), NULL) AS padded,
           if(isin[:2] IN ('US', 'CA'), isin[3:11], NULL) AS embedded
    FROM ${stage_securities} WHERE cusip <> ''
), identifiers AS (
    SELECT DISTINCT unnest(['cusip', 'cusip', 'cusip', 'isin']) AS kind,
           unnest([cusip, padded, embedded, isin]) AS value
    FROM guesses
), valid AS (SELECT kind, value FROM ${identifier_faults} WHERE fault IS NULL AND value IS NOT NULL), methods AS (
    SELECT *, CASE WHEN padded IN (SELECT value FROM valid WHERE kind = 'cusip') THEN 'zero_padded'
                   WHEN embedded IN (SELECT value FROM valid WHERE kind = 'cusip')
                        AND isin IN (SELECT value FROM valid WHERE kind = 'isin') THEN 'from_isin'
                   ELSE 'unrepaired' END AS method
    FROM guesses WHERE cusip NOT IN (SELECT value FROM valid WHERE kind = 'cusip')
)
SELECT security_id, cusip,
       CASE method WHEN 'zero_padded' THEN padded WHEN 'from_isin' THEN embedded END AS repaired_cusip,
       method
FROM methods
