SELECT *, 'country' AS null_columns FROM star_countries WHERE country IS NULL
