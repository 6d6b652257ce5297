SELECT * FROM (${anchors}) ORDER BY actor_id LIMIT 1
