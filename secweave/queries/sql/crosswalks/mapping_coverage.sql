WITH mart AS (
    SELECT SECURITY_TYPE AS type, ifnull(_L1_MAPPING_METHOD, 'NONE') AS l1, ifnull(_L2_MAPPING_METHOD, 'NONE') AS l2,
           MARKET_CAP AS cap
    FROM ${securities_mart}
)
SELECT ifnull(type, 'ALL') AS security_type, ifnull(l1, 'ALL') AS l1_method, ifnull(l2, 'ALL') AS l2_method,
       count(*) AS row_count, sum(cap) AS market_cap, count(*) / (SELECT count(*) FROM mart) AS share
FROM mart GROUP BY CUBE (type, l1, l2) HAVING count(*) > 0
