SELECT DISTINCT ON (sec_id, classification_scheme) * EXCLUDE (loaded_at) FROM ${classification_periods}
WHERE effective_dt <= DATE '2025-12-31' AND (end_dt IS NULL OR end_dt > DATE '2025-12-31')
ORDER BY sec_id, classification_scheme, effective_dt DESC, loaded_at DESC NULLS LAST, classification_code,
         end_dt DESC NULLS FIRST
