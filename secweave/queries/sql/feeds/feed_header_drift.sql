WITH headers AS (
    SELECT file_name, expected, string_split(lower(lines[1]), ',') AS found
    FROM ${delivered_files} WHERE len(lines) > 0 AND expected IS NOT NULL
), positions AS (
    SELECT DISTINCT file_name, column_name, list_position(expected, column_name) AS expected_position,
           list_position(found, column_name) AS found_position
    FROM (SELECT *, unnest(expected || found) AS column_name FROM headers)
)
SELECT file_name, column_name,
       CASE WHEN found_position IS NULL THEN 'missing' WHEN expected_position IS NULL THEN 'unexpected'
            ELSE 'moved' END AS finding,
       expected_position, found_position
FROM positions WHERE expected_position IS DISTINCT FROM found_position
