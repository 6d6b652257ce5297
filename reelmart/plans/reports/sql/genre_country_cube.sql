SELECT ['genre_country', 'genre', 'country', 'all'][grouping(listed_in_id, country_id) + 1] AS grain,
       listed_in_id, country_id,
       count(*) AS fact_rows,
       count(DISTINCT show_id) AS titles,
       count(DISTINCT actor_id) AS actors
FROM star_facts
GROUP BY CUBE (listed_in_id, country_id)
HAVING fact_rows > 0
