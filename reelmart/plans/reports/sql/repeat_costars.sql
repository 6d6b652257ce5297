SELECT first_name, last_name, count(DISTINCT show_id) AS shared_titles
FROM (${anchor_title_facts})
JOIN (${costar_candidates}) USING (actor_id)
GROUP BY ALL
HAVING shared_titles > 1
