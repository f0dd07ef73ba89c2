WITH counted AS (
    SELECT 'security_updates', 'not_empty', unnest(['sec_id', 'sec_name', 'cusip_num']), unnest([
        count(*) FILTER (WHERE trim(sec_id) = ''), count(*) FILTER (WHERE trim(sec_name) = ''),
        count(*) FILTER (WHERE trim(cusip_num) = '')
    ])
    FROM security_updates
)
FROM ${counted_checks}
