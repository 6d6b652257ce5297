-- The numbers that the actor sketches estimate.
SELECT listed_in_id, country_id, count(DISTINCT actor_id) AS actors, count(*) AS fact_rows
FROM star_facts
WHERE actor_id IS NOT NULL AND listed_in_id IS NOT NULL AND country_id IS NOT NULL
GROUP BY listed_in_id, ROLLUP (country_id)
