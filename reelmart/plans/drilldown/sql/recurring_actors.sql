SELECT actor_id, count(*) AS titles FROM (${credits}) GROUP BY ALL HAVING titles > 1
