WITH years AS (
    SELECT release_year AS year,
           count(*) AS num_tv_shows,
           lag(count(*), 1, count(*)) OVER (ORDER BY release_year) AS previous_count
    FROM star_titles
    WHERE title_type = 'TV Show' AND release_year IS NOT NULL
    GROUP BY release_year
)
SELECT * EXCLUDE (change),
       100 * change // previous_count AS percent_whole,
       round_even(10000 * change / previous_count, 0) / 100 AS percent_rounded,
       row_number() OVER (ORDER BY change / previous_count DESC, year) = 1 AS is_peak
FROM (SELECT *, num_tv_shows - previous_count AS change FROM years)
