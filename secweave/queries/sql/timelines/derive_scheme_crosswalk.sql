WITH classified AS ${classifications_as_of}, votes AS (
    SELECT a.classification_scheme AS from_scheme, a.classification_code AS from_code,
           b.classification_scheme AS to_scheme, b.classification_code AS to_code, count(*) AS support
    FROM classified a JOIN classified b USING (sec_id) WHERE from_scheme <> to_scheme GROUP BY ALL
)
SELECT *, sum(support) OVER translation::BIGINT AS security_count, support / security_count AS share
FROM votes WINDOW translation AS (PARTITION BY from_scheme, from_code, to_scheme)
QUALIFY row_number() OVER (translation ORDER BY support DESC, to_code) = 1
