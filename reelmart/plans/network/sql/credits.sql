-- The distinct pairs of a title and one of its actors.
SELECT DISTINCT show_id, actor_id FROM star_facts WHERE show_id IS NOT NULL AND actor_id IS NOT NULL
