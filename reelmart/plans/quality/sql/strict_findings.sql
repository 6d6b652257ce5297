-- Every value that is not known to be valid, nulls included.
SELECT 'duration' AS check_name, show_id AS row_id, duration AS bad_text, NULL::BIGINT AS bad_key
FROM star_titles WHERE (${duration_is_valid}) IS NOT TRUE
UNION ALL
SELECT 'rating', show_id, rating, NULL FROM star_titles WHERE (${rating_is_valid}) IS NOT TRUE
UNION ALL
SELECT 'show_id', id, NULL, show_id FROM star_facts ANTI JOIN star_titles USING (show_id)
UNION ALL
SELECT 'actor_id', id, NULL, actor_id FROM star_facts ANTI JOIN star_actors USING (actor_id)
UNION ALL
SELECT 'listed_in_id', id, NULL, listed_in_id
FROM star_facts ANTI JOIN star_genres USING (listed_in_id)
UNION ALL
SELECT 'country_id', id, NULL, country_id
FROM star_facts ANTI JOIN star_countries USING (country_id)
