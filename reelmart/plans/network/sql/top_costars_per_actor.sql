WITH cast_lists AS (SELECT * FROM (${credits}) JOIN star_actors USING (actor_id))
SELECT a.actor_id,
       row_number() OVER (PARTITION BY a.actor_id ORDER BY count(*) DESC, b.actor_id)::INT AS place,
       b.actor_id AS costar_id, b.full_name AS costar_name, count(*) AS shared_titles
FROM cast_lists AS a
JOIN cast_lists AS b ON a.show_id = b.show_id AND a.actor_id <> b.actor_id
WHERE b.gender = 'female'
GROUP BY a.actor_id, b.actor_id, b.full_name
HAVING shared_titles > 1
QUALIFY place <= 3
