WITH RECURSIVE spokes AS (
    SELECT security_id AS a, min(security_id) OVER (PARTITION BY kind, value) AS b FROM ${usable_identifiers}
    QUALIFY a <> b
), links AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes), reached(security_id, origin) AS (
    SELECT sec_id, sec_id FROM securities WHERE sec_id IS NOT NULL AND sec_id NOT IN (SELECT a FROM spokes)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = security_id WHERE origin < b
)
SELECT security_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY security_id
