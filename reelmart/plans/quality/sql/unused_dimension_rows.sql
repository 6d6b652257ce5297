SELECT 'title' AS dimension, show_id AS member_id, title AS member_name
FROM star_titles ANTI JOIN star_facts USING (show_id)
UNION ALL
SELECT 'actor', actor_id, full_name FROM star_actors ANTI JOIN star_facts USING (actor_id)
UNION ALL
SELECT 'genre', listed_in_id, listed_in FROM star_genres ANTI JOIN star_facts USING (listed_in_id)
UNION ALL
SELECT 'country', country_id, country FROM star_countries ANTI JOIN star_facts USING (country_id)
