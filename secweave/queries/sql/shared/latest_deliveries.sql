-- The fields `f` of each key's lines in the latest file of its feed that holds it.
SELECT feed, if(feed = 'securities', f[1], upper(trim(f[1]))) AS key, f
FROM ${plain_fields} JOIN feed_files USING (file_name, feed)
WHERE f[1] IS NOT NULL
QUALIFY rank() OVER (PARTITION BY feed, key ORDER BY delivered_at DESC, file_name DESC) = 1
