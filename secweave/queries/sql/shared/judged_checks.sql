-- The outcome of each of `checks` (kind, subject, texts, number) on the relation `checked`.
WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM checked) UNPIVOT INCLUDE NULLS (value FOR subject IN (COLUMNS(*)))
), frequencies AS (
    SELECT subject, value, count(*) AS n FROM cells WHERE subject IN (SELECT subject FROM checks) GROUP BY ALL
), measured AS (
    SELECT kind, subject, texts, number, (SELECT count(*) FROM checked) AS row_count, count(value) AS different,
           count(value) FILTER (WHERE n > 1) AS repeated,
           ifnull(list(value ORDER BY value) FILTER (WHERE NOT list_contains(texts, value)), []) AS others,
           ifnull(sum(n) FILTER (WHERE CASE kind
               WHEN 'not_null' THEN value IS NULL
               WHEN 'not_empty' THEN trim(value) = ''
               WHEN 'length' THEN length(value) <> number
               WHEN 'uppercase' THEN value <> upper(value)
               WHEN 'accepted_rows' THEN NOT list_contains(texts, value)
               WHEN 'no_leakage' THEN len(list_filter(texts, lambda text: value LIKE '%' || text || '%')) > 0
               ELSE list_contains(texts, value) END), 0) AS offending
    FROM checks LEFT JOIN frequencies USING (subject) GROUP BY kind, subject, texts, number
), outcomes AS (
    SELECT *, CASE kind
        WHEN 'exists' THEN ('Schema', 0, 'present')
        WHEN 'not_null' THEN ('Completeness', offending, offending || ' rows have no value')
        WHEN 'unique' THEN ('Uniqueness', row_count - different,
                            format('{} rows hold {} different values', row_count, different))
        WHEN 'unique_keys' THEN ('Uniqueness', repeated, '')
        WHEN 'accepted_values' THEN ('Validity', len(others), len(others) || ' other values'
            || if(len(others) = 0, '', ': [' || array_to_string(others[:10], '], [') || ']')
            || if(len(others) > 10, format(' and {} more', len(others) - 10), ''))
        WHEN 'row_count' THEN ('Volume', (row_count NOT BETWEEN 1 AND number)::INTEGER,
                               format('{} rows; 1 to {} are expected', row_count, number))
        WHEN 'length' THEN ('Format', offending, format('{} rows do not have {} characters', offending, number))
        WHEN 'uppercase' THEN ('Standardization', offending, offending || ' rows are not in upper case')
        WHEN 'no_leakage' THEN ('Business Rule', offending,
                                offending || ' rows contain ' || array_to_string(texts, ' or '))
        WHEN 'max_share' THEN ('Business Rule', (100 * offending > number * row_count)::INTEGER,
                               format('{} of {} rows; the limit is {}', offending, row_count, number / 100))
        WHEN 'equal_rowcount' THEN ('Reconciliation', abs(row_count - number),
                                    format('{} rows against {} in {}', row_count, number, texts[1]))
        ELSE ('Business Rule', offending, '')
    END::STRUCT(category VARCHAR, failures BIGINT, observed VARCHAR) AS outcome
    FROM measured
)
SELECT replace(kind, 'unique_keys', 'unique') AS kind, subject, outcome.category,
       if(outcome.failures = 0, 'pass', 'fail') AS status, outcome.failures, outcome.observed
FROM outcomes
