WITH cells (table_name, column_name, cell, width) AS (
    SELECT 'dim_title', 'title', title, 255 FROM star_titles
    UNION ALL SELECT 'dim_title', 'title_type', title_type, 20 FROM star_titles
    UNION ALL SELECT 'dim_title', 'director', director, 255 FROM star_titles
    UNION ALL SELECT 'dim_title', 'rating', rating, 10 FROM star_titles
    UNION ALL SELECT 'dim_title', 'duration', duration, 20 FROM star_titles
    UNION ALL SELECT 'dim_genre', 'listed_in', listed_in, 255 FROM star_genres
    UNION ALL SELECT 'dim_country', 'country', country, 255 FROM star_countries
    UNION ALL SELECT 'dim_actor', 'full_name', full_name, 255 FROM star_actors
    UNION ALL SELECT 'dim_actor', 'first_name', first_name, 255 FROM star_actors
    UNION ALL SELECT 'dim_actor', 'last_name', last_name, 255 FROM star_actors
    UNION ALL SELECT 'dim_actor', 'gender', gender, 255 FROM star_actors
),
ids (table_name, id) AS (
    SELECT 'dim_title', show_id FROM star_titles
    UNION ALL SELECT 'dim_genre', listed_in_id FROM star_genres
    UNION ALL SELECT 'dim_country', country_id FROM star_countries
    UNION ALL SELECT 'dim_actor', actor_id FROM star_actors
    UNION ALL SELECT 'fact_title', id FROM star_facts
),
breaches (table_name, rule) AS (
    SELECT table_name, 'too_long_' || column_name FROM cells WHERE length(cell) > width
    UNION ALL
    SELECT table_name, if(id IS NULL, 'null_ids', 'repeated_ids') FROM ids
    QUALIFY id IS NULL OR row_number() OVER (PARTITION BY table_name, id) > 1
    UNION ALL
    SELECT 'fact_title', 'dangling_' || check_name FROM (${strict_findings}) WHERE bad_key IS NOT NULL
)
SELECT table_name, rule, count(*) AS violations FROM breaches GROUP BY ALL
