SELECT actor_id, full_name, first_name, last_name,
       if(update_id IS NULL, a.gender, u.gender) AS gender, update_id
FROM star_actors AS a
LEFT JOIN label_updates AS u USING (actor_id)
QUALIFY row_number() OVER (PARTITION BY actor_id ORDER BY issued_at DESC, update_id DESC) = 1
