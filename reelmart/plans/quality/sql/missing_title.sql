SELECT show_id, title,
       concat_ws(
           ',',
           if(title IS NULL, 'title', NULL),
           if(release_year IS NULL, 'release_year', NULL),
           if(rating IS NULL, 'rating', NULL),
           if(duration IS NULL, 'duration', NULL),
           if(date_added IS NULL, 'date_added', NULL)
       ) AS null_columns
FROM star_titles
WHERE null_columns <> ''
