-- The rows of `identifiers` with the `fault` of their `value` as an identifier of their `kind`.
WITH numbered AS (
    SELECT *, [instr('0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ', letter) - 1
           FOR letter IN string_split(value, '')] AS numbers,
           regexp_full_match(value, CASE kind WHEN 'cusip' THEN '[A-Z0-9]{8}\d' WHEN 'isin' THEN '[A-Z]{2}[A-Z0-9]{9}\d'
                                              ELSE '[A-Z0-9]{6}\d' END) AS well_formed
    FROM identifiers
), backwards AS (
    SELECT *, list_reverse(
        if(kind = 'isin', try_cast(string_split(array_to_string(numbers, ''), '') AS BIGINT[]), numbers)
    ) AS terms
    FROM numbered
)
SELECT * EXCLUDE (numbers, well_formed, terms), CASE
    WHEN NOT well_formed THEN 'format'
    WHEN list_sum(list_transform(terms, lambda n, i: if(
        kind = 'sedol', n * [1, 9, 3, 7, 1, 3, 1][i], n * (2 - i % 2) // 10 + n * (2 - i % 2) % 10
    ))) % 10 <> 0 THEN 'check_digit'
END AS fault
FROM backwards
