WITH counts AS (
    SELECT country_id, country, actor_id, full_name, count(DISTINCT show_id) AS titles
    FROM star_facts JOIN star_actors USING (actor_id) JOIN star_countries USING (country_id)
    WHERE show_id IS NOT NULL
    GROUP BY ALL
)
SELECT country_id,
       row_number() OVER (PARTITION BY country_id ORDER BY titles DESC, actor_id)::INT AS place,
       * EXCLUDE (country_id)
FROM counts
QUALIFY place <= 10
