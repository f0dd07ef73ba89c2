WITH repeated AS (
    SELECT sec_id, count(*) AS row_count, count(DISTINCT securities) AS distinct_rows
    FROM securities WHERE sec_id IS NOT NULL GROUP BY sec_id HAVING count(*) > 1
), differing AS (
    SELECT sec_id, name, list_position((SELECT list(column_name) FROM (DESCRIBE securities)), name) AS place
    FROM (FROM securities SEMI JOIN repeated USING (sec_id))
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (sec_id))))
    GROUP BY sec_id, name HAVING count(DISTINCT [value]) > 1
)
SELECT sec_id, row_count, distinct_rows, ifnull(string_agg(name, ',' ORDER BY place), '') AS differing_columns
FROM repeated LEFT JOIN differing USING (sec_id) GROUP BY ALL
