SELECT show_id, title, (year(date_added) - release_year)::INT AS time_interval
FROM star_titles
WHERE title_type = 'Movie' AND time_interval IS NOT NULL
