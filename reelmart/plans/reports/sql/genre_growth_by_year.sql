WITH years AS (
    SELECT listed_in_id, release_year, listed_in, count(DISTINCT show_id) AS shows
    FROM star_facts JOIN star_titles USING (show_id) JOIN star_genres USING (listed_in_id)
    WHERE title_type = 'TV Show' AND release_year IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       lag(release_year) OVER genre AS previous_year,
       coalesce(100 * (shows - lag(shows) OVER genre) / lag(shows) OVER genre, 0) AS percent_increase
FROM years
WINDOW genre AS (PARTITION BY listed_in_id ORDER BY release_year)
