SELECT *, 'listed_in' AS null_columns FROM star_genres WHERE listed_in IS NULL
