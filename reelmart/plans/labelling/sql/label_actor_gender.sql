SELECT actor_id, full_name, if(reply_id IS NULL, ' ', label) AS gender
FROM (${keyed_actors})
LEFT JOIN (${latest_labels}) USING (lookup_key)
