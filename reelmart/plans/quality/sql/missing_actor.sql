SELECT actor_id, full_name,
       concat_ws(
           ',',
           if(full_name IS NULL, 'full_name', NULL),
           if(first_name IS NULL, 'first_name', NULL),
           if(last_name IS NULL, 'last_name', NULL)
       ) AS null_columns
FROM star_actors
WHERE null_columns <> ''
