-- The rows of the three stored list dimensions, each with the list that it comes from.
SELECT 'listed_in' AS list_name, listed_in_id AS member_id, listed_in AS member_name FROM star_genres
UNION ALL SELECT 'country', country_id, country FROM star_countries
UNION ALL SELECT 'cast_names', actor_id, full_name FROM star_actors
