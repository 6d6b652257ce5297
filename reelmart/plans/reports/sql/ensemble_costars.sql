WITH anchor AS (SELECT actor_id FROM (${first_anchor}))
SELECT DISTINCT first_name, last_name
FROM star_facts
JOIN star_actors USING (actor_id)
WHERE gender = 'female'
  AND actor_id NOT IN (FROM anchor)
  AND show_id IN (SELECT show_id FROM star_facts JOIN anchor USING (actor_id))
QUALIFY count(*) OVER (PARTITION BY show_id) > 1
