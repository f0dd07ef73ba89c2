SELECT * EXCLUDE (age),
       CASE WHEN update_id IS NULL THEN 'kept'
            WHEN security_id IN (SELECT sec_id FROM securities) THEN 'updated'
            ELSE 'inserted' END AS action
FROM ${ranked_images} WHERE age = 1
