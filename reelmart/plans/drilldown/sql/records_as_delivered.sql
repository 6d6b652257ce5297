SELECT row_ord, title_type AS "type", title, director, cast_names AS "cast", country, date_added,
       release_year, rating, duration, listed_in, description
FROM catalog_titles
