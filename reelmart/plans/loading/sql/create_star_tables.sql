SELECT 'dim_title' AS table_name, count(*) AS row_count, min(show_id) AS min_id,
       max(show_id) AS max_id
FROM star_titles
UNION ALL SELECT 'dim_genre', count(*), min(listed_in_id), max(listed_in_id) FROM star_genres
UNION ALL SELECT 'dim_country', count(*), min(country_id), max(country_id) FROM star_countries
UNION ALL SELECT 'dim_actor', count(*), min(actor_id), max(actor_id) FROM star_actors
UNION ALL SELECT 'fact_title', count(*), min(id), max(id) FROM star_facts
