-- The usable classification rows, typed.
FROM (
    SELECT sec_id, upper(trim(COLUMNS('scheme|code'))),
           try_cast(regexp_extract(trim(COLUMNS('_dt$')), '^\d{4}-\d\d-\d\d$') AS DATE),
           try_cast(regexp_extract(trim(_loaded_at), '^\d{4}-\d\d-\d\d ([01]?\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP)
               AS loaded_at
    FROM security_classifications
)
WHERE sec_id IS NOT NULL AND effective_dt IS NOT NULL AND classification_scheme <> '' AND classification_code <> ''
