WITH counted AS (
    SELECT 'security_updates', 'not_null', unnest(['sec_id', 'modify_ts', '_loaded_at']),
           count(*) - unnest([count(sec_id), count(modify_ts), count(_loaded_at)])
    FROM security_updates
)
FROM ${counted_checks}
