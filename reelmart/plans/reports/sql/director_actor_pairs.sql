SELECT director, actor_id, full_name, count(DISTINCT show_id) AS shared_titles,
       min(release_year) AS first_year, max(release_year) AS last_year
FROM star_facts JOIN star_titles USING (show_id) JOIN star_actors USING (actor_id)
WHERE director <> ''
GROUP BY ALL
HAVING shared_titles > 1
