(SELECT '' AS file_name, * FROM securities LIMIT 0)
UNION ALL
SELECT file_name, f[1], f[2], f[3], f[4], f[5], f[6], f[7], f[8], f[9], f[10], f[11], f[12],
       f[13], f[14], f[15], f[16], f[17], f[18], f[19], f[20], f[21], f[22], f[23]
FROM ${plain_fields} WHERE feed = 'securities'
