SELECT id, show_id, actor_id, listed_in_id, country_id, title, full_name, listed_in, country
FROM star_facts
JOIN star_titles USING (show_id)
JOIN star_actors USING (actor_id)
JOIN star_genres USING (listed_in_id)
JOIN star_countries USING (country_id)
