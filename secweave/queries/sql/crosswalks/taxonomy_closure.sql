WITH RECURSIVE links AS ${class_links}, walks(codes) AS (
    SELECT DISTINCT [code] FROM links
    UNION ALL
    SELECT codes || [parent] FROM walks JOIN links ON code = codes[-1]
    WHERE is_class AND NOT list_contains(codes, parent)
)
SELECT codes[1] AS asset_class_code, codes[-1] AS ancestor_code, min(len(codes) - 1)::INTEGER AS distance
FROM walks GROUP BY ALL
