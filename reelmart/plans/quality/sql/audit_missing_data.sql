SELECT 'actor' AS check_name, actor_id AS row_id, full_name AS row_name, null_columns
FROM (${missing_actor})
UNION ALL SELECT 'country', * FROM (${missing_country})
UNION ALL SELECT 'genre', * FROM (${missing_genre})
UNION ALL SELECT 'title', * FROM (${missing_title})
UNION ALL SELECT 'fact', id, NULL, null_columns FROM (${missing_fact})
