WITH cells AS (FROM securities UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))), rules AS (
    SELECT *, lower(column_name) IN (SELECT column_name FROM (DESCRIBE securities)) AND CASE
        WHEN kind = 'length' THEN expected_length IS NOT NULL
        WHEN kind IN ('accepted', 'forbidden') THEN texts IS NOT NULL
        ELSE kind IN ('not_null', 'unique', 'not_empty', 'uppercase') END AS sound
    FROM check_rules WHERE list_contains(tags, 'nightly')
), counted AS (
    SELECT rule_id, if(kind = 'unique', count(name) - count(DISTINCT value), count(name) FILTER (WHERE CASE kind
        WHEN 'not_null' THEN value IS NULL
        WHEN 'not_empty' THEN trim(value) = ''
        WHEN 'uppercase' THEN value <> upper(value)
        WHEN 'length' THEN length(value) <> expected_length
        WHEN 'accepted' THEN NOT list_contains(texts, value)
        WHEN 'forbidden' THEN len(list_filter(texts, lambda text: value LIKE '%' || text || '%')) > 0
    END)) AS found
    FROM rules LEFT JOIN cells ON name = lower(column_name) WHERE sound GROUP BY rule_id, kind
)
SELECT rule_id,
       CASE WHEN found IS NULL THEN 'error'
            WHEN found <= ifnull(max_share, 0) * (SELECT count(*) FROM securities) THEN 'pass'
            WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status,
       found AS failures
FROM rules LEFT JOIN counted USING (rule_id)
