WITH matched AS (SELECT * FROM (${matched_records}) WHERE show_id IS NOT NULL),
new_cast AS (
    SELECT show_id, unnest(string_split(cast_names, ', ')) AS full_name
    FROM matched JOIN catalog_titles USING (row_ord)
),
old_cast AS (
    SELECT show_id, full_name
    FROM matched JOIN star_facts USING (show_id) JOIN star_actors USING (actor_id)
)
SELECT *, 'added' AS difference FROM (FROM new_cast EXCEPT FROM old_cast) WHERE full_name <> ''
UNION ALL
SELECT *, 'removed' FROM (FROM old_cast EXCEPT FROM new_cast) WHERE full_name <> ''
