WITH RECURSIVE links AS (${costar_links}),
lowest (actor_id, component_id) USING KEY (actor_id) AS (
    SELECT actor_id, actor_id FROM star_actors
    UNION ALL
    SELECT costar_id, min(changed.component_id)
    FROM lowest AS changed
    JOIN links USING (actor_id)
    JOIN recurring.lowest AS known ON known.actor_id = costar_id
    WHERE changed.component_id < known.component_id
    GROUP BY costar_id
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM lowest
