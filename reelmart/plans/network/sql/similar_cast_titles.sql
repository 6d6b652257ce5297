WITH counted AS (SELECT *, count(*) OVER (PARTITION BY show_id) AS actors FROM (${credits}))
SELECT a.show_id AS show_a, b.show_id AS show_b, count(*) AS shared_actors,
       count(*) / (a.actors + b.actors - count(*)) AS similarity
FROM counted AS a
JOIN counted AS b ON a.actor_id = b.actor_id AND a.show_id < b.show_id
GROUP BY a.show_id, b.show_id, a.actors, b.actors
HAVING shared_actors >= 3 AND similarity >= 0.8
