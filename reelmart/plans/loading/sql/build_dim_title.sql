SELECT row_number() OVER (ORDER BY row_ord) - 1 AS show_id, title, title_type, director,
       release_year, rating, duration, parsed_date AS date_added, description
FROM catalog_titles
JOIN (${record_dates}) USING (row_ord)
