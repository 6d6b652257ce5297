SELECT title_type, rating, max(year(date_added) - release_year)::INT AS time_interval
FROM star_titles
GROUP BY ALL
