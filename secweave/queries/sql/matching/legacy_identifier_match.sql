WITH holders AS (SELECT kind, value, min(security_id) AS id, count(*) AS n FROM ${usable_identifiers} GROUP BY ALL),
matched AS (
    SELECT legacy_id, CASE WHEN security_id IN (SELECT sec_id FROM securities) THEN [security_id, 'ID']
                           WHEN by_isin.n = 1 THEN [by_isin.id, 'ISIN'] WHEN by_cusip.n = 1 THEN [by_cusip.id, 'CUSIP']
                           WHEN by_isin.n > 1 OR by_cusip.n > 1 THEN [NULL, 'AMBIGUOUS']
                           ELSE [NULL, 'NONE'] END AS outcome
    FROM legacy_securities
    LEFT JOIN holders by_isin ON by_isin.kind = 'isin' AND by_isin.value = upper(trim(isin))
    LEFT JOIN holders by_cusip ON by_cusip.kind = 'cusip' AND by_cusip.value = upper(trim(cusip))
)
SELECT legacy_id, outcome[1] AS security_id, outcome[2] AS match_method FROM matched
