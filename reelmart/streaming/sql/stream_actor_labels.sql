SELECT actor_id, if(reply_id IS NULL, gender, label) AS gender, reply_id
FROM (${keyed_actors})
LEFT JOIN (${latest_labels}) USING (lookup_key)
