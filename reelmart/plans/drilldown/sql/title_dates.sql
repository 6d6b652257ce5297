SELECT show_id,
       year(date_added)::INT AS year_added,
       month(date_added)::INT AS month_added,
       (year(date_added) - release_year)::INT AS time_interval
FROM star_titles
