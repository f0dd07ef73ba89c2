-- Without the time of conversion, which is that of the run.
WITH staged AS (SELECT update_id AS scope, false AS fill_unknown, * FROM ${staged_messages})
SELECT * EXCLUDE (_TRANSFORMATION_TS) RENAME (scope AS update_id) FROM ${converted_rows}
