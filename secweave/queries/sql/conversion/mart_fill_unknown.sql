WITH staged AS (SELECT 0 AS scope, true AS fill_unknown, * FROM ${stage_securities})
SELECT * EXCLUDE (scope) FROM ${converted_rows}
