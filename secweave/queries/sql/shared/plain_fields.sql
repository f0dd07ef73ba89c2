-- The fields `f` of each acceptable line of an unquoted delivery.
SELECT file_name, feed, list_transform(string_split(line, ','), lambda field: nullif(field, '')) AS f
FROM (SELECT file_name, feed, expected, unnest(lines[2:]) AS line FROM ${delivered_files}
      WHERE string_split(lower(lines[1]), ',') = expected)
WHERE len(f) = len(expected)
