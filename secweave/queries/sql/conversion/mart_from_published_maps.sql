WITH published AS ${map_strategies},
converted AS (
    WITH raw_records AS (SELECT NULL AS carried, * FROM securities UNION ALL FROM security_updates),
    staged AS (SELECT 0 AS scope, false AS fill_unknown, * EXCLUDE (carried) FROM ${staged_records})
    SELECT * EXCLUDE (scope) FROM ${converted_rows}
)
SELECT converted.* REPLACE (
    tgt_strategy_code AS STRATEGY_CODE, tgt_strategy_desc AS STRATEGY_DESCRIPTION,
    strategy_mapping_method AS _L2_MAPPING_METHOD, TIMESTAMPTZ '2026-04-06 12:00:00+00' AS _TRANSFORMATION_TS
)
FROM converted LEFT JOIN published ON published.security_id = converted.SECURITY_ID
