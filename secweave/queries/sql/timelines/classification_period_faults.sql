WITH periods AS (SELECT DISTINCT * EXCLUDE (loaded_at) FROM ${classification_periods}), compared AS (
    SELECT *, max(ifnull(end_dt, DATE 'infinity')) OVER (
        PARTITION BY sec_id, classification_scheme ORDER BY effective_dt, end_dt, classification_code
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reach
    FROM periods WHERE end_dt IS NULL OR end_dt > effective_dt
)
SELECT * EXCLUDE (reach), 'gap' AS fault, (effective_dt - reach)::INTEGER AS gap_days FROM compared
WHERE reach < effective_dt
UNION ALL SELECT * EXCLUDE (reach), 'overlap', NULL FROM compared WHERE reach > effective_dt
UNION ALL SELECT *, 'inverted', NULL FROM periods WHERE end_dt <= effective_dt
