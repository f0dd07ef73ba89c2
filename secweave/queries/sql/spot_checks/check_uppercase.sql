WITH counted AS (
    SELECT 'security_classifications', 'uppercase', unnest(['classification_scheme', 'classification_code']), unnest([
        count(*) FILTER (WHERE classification_scheme <> upper(classification_scheme)),
        count(*) FILTER (WHERE classification_code <> upper(classification_code))
    ])
    FROM security_classifications
)
FROM ${counted_checks}
