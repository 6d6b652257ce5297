WITH counted AS (SELECT *, count(*) OVER (PARTITION BY actor_id) AS titles FROM (${credits}))
SELECT a.actor_id AS actor_a, b.actor_id AS actor_b, count(*) AS shared_titles,
       count(*) / (a.titles + b.titles - count(*)) AS overlap
FROM counted AS a
JOIN counted AS b ON a.show_id = b.show_id AND a.actor_id < b.actor_id
GROUP BY a.actor_id, b.actor_id, a.titles, b.titles
HAVING shared_titles > 1
