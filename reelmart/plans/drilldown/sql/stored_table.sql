SELECT * FROM star_titles
