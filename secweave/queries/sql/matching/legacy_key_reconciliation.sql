WITH ours AS (SELECT SECURITY_ID AS id, count(*) AS n FROM ${securities_mart} GROUP BY ALL),
theirs AS (SELECT security_id AS id, count(*) AS n FROM legacy_securities GROUP BY ALL)
SELECT ifnull(ours.id, theirs.id) AS security_id,
       CASE WHEN security_id IS NULL THEN 'null_id' WHEN ours.n IS NULL THEN 'missing_in_mart'
            WHEN theirs.n IS NULL THEN 'missing_in_legacy' ELSE 'count_differs' END AS finding,
       ifnull(ours.n, 0) AS mart_rows, ifnull(theirs.n, 0) AS legacy_rows
FROM ours FULL JOIN theirs ON ours.id IS NOT DISTINCT FROM theirs.id
WHERE security_id IS NULL OR mart_rows <> legacy_rows
