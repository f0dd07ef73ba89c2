-- Without the time of conversion, which is that of the run.
WITH staged AS (SELECT 0 AS scope, false AS fill_unknown, * FROM ${upsert_security_master})
SELECT * EXCLUDE (scope, _TRANSFORMATION_TS) FROM ${converted_rows}
