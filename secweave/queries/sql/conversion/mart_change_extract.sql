WITH old_mart AS (SELECT COLUMNS('^[A-Z].*') FROM ${securities_mart}),
new_mart AS (SELECT COLUMNS('^[A-Z].*') FROM ${mart_incremental_merge}),
single_ids AS (
    SELECT SECURITY_ID FROM old_mart WHERE SECURITY_ID IS NOT NULL GROUP BY ALL HAVING count(*) = 1
    INTERSECT SELECT SECURITY_ID FROM new_mart GROUP BY ALL HAVING count(*) = 1
),
changed AS (
    SELECT if(SECURITY_ID IN (FROM single_ids), 'update_before', 'delete') AS change, *
    FROM (FROM old_mart EXCEPT ALL FROM new_mart)
    UNION ALL
    SELECT if(SECURITY_ID IN (FROM single_ids), 'update_after', 'insert'), *
    FROM (FROM new_mart EXCEPT ALL FROM old_mart)
)
SELECT change, count(*) AS copies, * EXCLUDE (change) FROM changed GROUP BY ALL
