SELECT SECURITY_TYPE AS security_type,
       CASE WHEN ifnull(PRICE, 0) <= 0 THEN 'unpriced' WHEN age IS NULL THEN 'undated' WHEN age < 0 THEN 'future'
            WHEN age <= 5 THEN 'fresh' WHEN age <= 30 THEN 'stale' ELSE 'very_stale' END AS bucket,
       count(*) AS row_count, max(age)::INTEGER AS max_age_days
FROM (SELECT *, DATE '2026-03-02' - PRICE_DATE AS age FROM ${securities_mart}) WHERE STATUS = 'A' GROUP BY ALL
