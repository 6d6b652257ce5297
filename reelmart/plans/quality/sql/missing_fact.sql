SELECT *,
       concat_ws(
           ',',
           if(show_id IS NULL, 'show_id', NULL),
           if(actor_id IS NULL, 'actor_id', NULL),
           if(listed_in_id IS NULL, 'listed_in_id', NULL),
           if(country_id IS NULL, 'country_id', NULL)
       ) AS null_columns
FROM star_facts
WHERE null_columns <> ''
