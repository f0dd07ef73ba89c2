WITH messages AS (SELECT update_id, security_id AS sec_id, updated_at::DATE AS change_date FROM ${staged_messages}),
in_force AS (
    SELECT DISTINCT ON (sec_id, change_date, classification_scheme) *
    FROM (SELECT DISTINCT sec_id, change_date FROM messages) JOIN ${classification_periods} USING (sec_id)
    WHERE effective_dt <= change_date AND (end_dt IS NULL OR end_dt > change_date)
    ORDER BY sec_id, change_date, classification_scheme,
             effective_dt DESC, loaded_at DESC NULLS LAST, classification_code
)
SELECT update_id, sec_id, change_date,
       max(classification_code) FILTER (WHERE classification_scheme = 'TRADE5') AS trade_code,
       max(classification_code) FILTER (WHERE classification_scheme = 'HOUSE') AS house_code,
       max(classification_code) FILTER (WHERE classification_scheme = 'RISKBAND') AS risk_code
FROM messages LEFT JOIN in_force USING (sec_id, change_date) GROUP BY ALL
