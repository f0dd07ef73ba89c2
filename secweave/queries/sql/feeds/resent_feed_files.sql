SELECT file_name, feed, delivered_at,
       first(file_name) OVER copies AS first_file_name, first(delivered_at) OVER copies AS first_delivered_at
FROM feed_files WHERE file_name IN (SELECT file_name FROM ${delivered_files} WHERE len(lines) > 1)
WINDOW copies AS (PARTITION BY feed, content ORDER BY delivered_at, file_name)
QUALIFY file_name <> first_file_name
