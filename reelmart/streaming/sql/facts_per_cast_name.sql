-- What a streamed star holds per actor, apart from the keys, which depend on the order of arrival.
WITH actors AS (${build_dim_actor}),
facts AS (${build_fact_title})
SELECT full_name, count(DISTINCT show_id) AS titles, count(id) AS fact_rows
FROM actors
LEFT JOIN facts USING (actor_id)
GROUP BY ALL
