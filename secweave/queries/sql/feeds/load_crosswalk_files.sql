WITH records AS (
    SELECT file_name, feed, expected, list_transform(lines, lambda line: list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
    )) AS records
    FROM ${delivered_files} WHERE feed IN ('class_crosswalk', 'strategy_crosswalk')
), entries AS (
    SELECT file_name, feed, expected, unnest(records[2:]) AS f FROM records
    WHERE list_transform(records[1], lambda name: lower(name)) = expected
)
SELECT file_name, feed, f[1] AS src_code, f[2] AS src_desc,
       f[list_position(expected, 'tgt_asset_class')] AS tgt_asset_class,
       f[list_position(expected, 'tgt_asset_class_code')] AS tgt_asset_class_code,
       f[list_position(expected, 'tgt_strategy_code')] AS tgt_strategy_code,
       f[list_position(expected, 'tgt_strategy_desc')] AS tgt_strategy_desc,
       try_cast(if(f[-1] SIMILAR TO '[+-]?\d+', f[-1], NULL) AS INTEGER) AS mapping_priority
FROM entries WHERE len(f) = len(expected) AND (f[-1] IS NULL OR mapping_priority IS NOT NULL)
