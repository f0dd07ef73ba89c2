WITH members AS (FROM ${stage_securities} JOIN ${security_identity_clusters} USING (security_id)), best AS (
    SELECT DISTINCT ON (cluster_id, kind) cluster_id, kind, value
    FROM members UNPIVOT (value FOR kind IN (cusip, isin, sedol, security_name, issuer, asset_class_code))
    WHERE if(kind IN ('cusip', 'isin', 'sedol'),
             [kind, value] IN (SELECT [kind, value] FROM ${usable_identifiers}), value <> '')
    ORDER BY cluster_id, kind, updated_at DESC NULLS LAST, value
)
FROM (SELECT cluster_id, count(DISTINCT security_id) AS id_count, count(*) AS row_count FROM members GROUP BY ALL)
LEFT JOIN (
    FROM best PIVOT (max(value) FOR kind IN ('cusip', 'isin', 'sedol', 'security_name', 'issuer', 'asset_class_code'))
) USING (cluster_id)
