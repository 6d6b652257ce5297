WITH work AS (SELECT * FROM star_facts JOIN star_titles USING (show_id)),
spans AS (
    SELECT actor_id, count(DISTINCT show_id) AS titles, min(release_year) AS first_year,
           max(release_year) AS last_year, nullif(max(pause), 0) AS longest_break
    FROM (
        SELECT *,
               release_year - lag(release_year) OVER (PARTITION BY actor_id ORDER BY release_year)
                   AS pause
        FROM work
    )
    GROUP BY ALL
),
genres AS (
    SELECT DISTINCT ON (actor_id) actor_id, listed_in_id AS main_genre_id
    FROM work
    WHERE listed_in_id IS NOT NULL
    GROUP BY actor_id, listed_in_id
    ORDER BY count(DISTINCT show_id) DESC, listed_in_id
)
SELECT actor_id, full_name, coalesce(titles, 0) AS titles, first_year, last_year, longest_break,
       main_genre_id
FROM star_actors
LEFT JOIN spans USING (actor_id)
LEFT JOIN genres USING (actor_id)
