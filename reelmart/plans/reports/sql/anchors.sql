-- The stored actors with the default anchor's name.
SELECT * FROM star_actors WHERE first_name = 'Alex' AND last_name = 'Anchor'
