SELECT row_ord, title, release_year, rating, duration, date_added
FROM catalog_titles
WHERE title IS NULL OR release_year IS NULL OR rating IS NULL OR duration IS NULL
   OR date_added IS NULL
