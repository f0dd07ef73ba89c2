WITH cells AS (FROM securities UNPIVOT (value FOR column_name IN (COLUMNS(*)))), tops AS (
    SELECT DISTINCT ON (column_name) column_name, value AS top_value, count(*) AS top_count
    FROM cells GROUP BY column_name, value ORDER BY column_name, top_count DESC, value
)
SELECT column_name, row_count, row_count - count(value) AS null_count,
       count(*) FILTER (WHERE trim(value) = '') AS blank_count, count(DISTINCT value) AS distinct_count,
       min(length(value))::INTEGER AS min_length, max(length(value))::INTEGER AS max_length, top_value, top_count
FROM (SELECT column_name, (SELECT count(*) FROM securities) AS row_count FROM (DESCRIBE securities))
LEFT JOIN cells USING (column_name) LEFT JOIN tops USING (column_name)
GROUP BY column_name, row_count, top_value, top_count
