SELECT listed_in_id,
       row_number() OVER (PARTITION BY listed_in_id ORDER BY time_interval DESC, show_id)::INT
           AS place,
       listed_in, show_id, title, time_interval
FROM (SELECT DISTINCT show_id, listed_in_id FROM star_facts)
JOIN (${film_release_gaps}) USING (show_id)
JOIN star_genres USING (listed_in_id)
QUALIFY place <= 10
