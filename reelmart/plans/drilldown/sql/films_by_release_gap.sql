SELECT * FROM (${film_release_gaps}) ORDER BY time_interval DESC, show_id
