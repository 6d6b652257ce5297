WITH RECURSIVE links AS (${costar_links}),
reached (actor_id, separation) USING KEY (actor_id) AS (
    SELECT actor_id, 0 FROM (${anchors})
    UNION ALL
    SELECT DISTINCT costar_id, separation + 1
    FROM reached JOIN links USING (actor_id)
    WHERE costar_id NOT IN (SELECT actor_id FROM recurring.reached)
)
SELECT actor_id, separation FROM star_actors LEFT JOIN reached USING (actor_id)
