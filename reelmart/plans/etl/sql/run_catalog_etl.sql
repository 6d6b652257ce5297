-- The records of the files and their actors take the place of the stored tables.
WITH catalog_titles AS (
    SELECT row_number() OVER (ORDER BY file_id, record_no) AS row_ord, * FROM (${read_catalog_csv})
),
star_actors AS (${build_dim_actor})
SELECT 'titles' AS measure, count(*) AS total FROM catalog_titles
UNION ALL SELECT 'genres', count(*) FROM (${build_dim_genre})
UNION ALL SELECT 'countries', count(*) FROM (${build_dim_country})
UNION ALL SELECT 'actors', count(*) FROM star_actors
UNION ALL SELECT 'facts', count(*) FROM (${build_fact_title})
UNION ALL SELECT 'invalid_durations', count(*) FROM catalog_titles WHERE NOT (${duration_is_valid})
UNION ALL SELECT 'female_actors', count(*) FROM (${label_actor_gender}) WHERE gender = 'female'
