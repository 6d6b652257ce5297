SELECT listed_in_id, release_year,
       count(*) FILTER (gender = 'female') AS female,
       count(*) FILTER (gender = 'male') AS male,
       count(*) FILTER (gender IS NULL OR gender NOT IN ('female', 'male')) AS unlabelled,
       female / nullif(female + male, 0) AS female_share
FROM (SELECT DISTINCT listed_in_id, show_id, actor_id FROM star_facts)
JOIN star_titles USING (show_id)
JOIN star_actors USING (actor_id)
GROUP BY listed_in_id, release_year
