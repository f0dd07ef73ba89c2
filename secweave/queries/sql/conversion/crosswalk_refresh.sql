WITH class_crosswalk AS (FROM class_crosswalk_revised)
SELECT * REPLACE (TIMESTAMPTZ '2026-03-03 12:00:00+00' AS _TRANSFORMATION_TS) FROM ${securities_mart}
