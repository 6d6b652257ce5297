-- Both directions of each link between stored actors who share a title.
WITH stored AS (SELECT * FROM (${credits}) SEMI JOIN star_actors USING (actor_id))
SELECT DISTINCT a.actor_id, b.actor_id AS costar_id FROM stored AS a JOIN stored AS b USING (show_id)
