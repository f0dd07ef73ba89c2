-- Each delivery with its non-empty lines and the columns that its feed should have.
SELECT file_name, feed,
       list_filter(regexp_split_to_array(regexp_replace(ifnull(content, ''), '^\x{FEFF}', ''), '\r?\n'),
                   lambda line: line <> '') AS lines,
       CASE feed
           WHEN 'securities' THEN (SELECT list(column_name) FROM (DESCRIBE securities))
           WHEN 'asset_classes' THEN (SELECT list(column_name) FROM (DESCRIBE asset_classes))
           WHEN 'security_classifications' THEN (SELECT list(column_name) FROM (DESCRIBE security_classifications))
           WHEN 'class_crosswalk' THEN (SELECT list(column_name) FROM (DESCRIBE class_crosswalk))
           WHEN 'strategy_crosswalk' THEN (SELECT list(column_name) FROM (DESCRIBE strategy_crosswalk))
       END AS expected
FROM feed_files
