SELECT month(date_added)::INT AS month, count(*) AS num_releases FROM star_titles GROUP BY ALL
