(SELECT '' AS file_name, * FROM security_classifications LIMIT 0)
UNION ALL
SELECT file_name, f[1], f[2], f[3], f[4], f[5], f[6], f[7]
FROM ${plain_fields} WHERE feed = 'security_classifications'
