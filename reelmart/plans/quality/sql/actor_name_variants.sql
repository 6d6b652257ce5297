WITH keyed AS (
    SELECT *, regexp_replace(trim(lower((${folded_name})), ' '), ' +', ' ', 'g') AS name_key
    FROM star_actors
)
SELECT actor_id, name_key,
       min(actor_id) OVER variants AS canonical_actor_id,
       count(*) OVER variants AS group_size,
       list_has_all(list(gender) OVER variants, ['female', 'male']) AS labels_conflict
FROM keyed
WHERE name_key <> ''
WINDOW variants AS (PARTITION BY name_key)
QUALIFY group_size > 1
