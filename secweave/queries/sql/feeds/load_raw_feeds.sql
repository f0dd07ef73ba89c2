SELECT file_name, feed,
       CASE WHEN len(lines) = 0 THEN 'empty'
            WHEN string_split(lower(lines[1]), ',') = expected THEN 'loaded' ELSE 'bad_header' END AS status,
       len(lines[2:]) AS data_lines,
       (SELECT count(*) FROM ${plain_fields} accepted WHERE accepted.file_name = files.file_name) AS rows_loaded,
       data_lines - (SELECT count(*) FROM ${plain_fields} accepted WHERE accepted.file_name = files.file_name)
           AS rows_rejected
FROM ${delivered_files} files
WHERE feed IN ('securities', 'asset_classes', 'security_classifications')
