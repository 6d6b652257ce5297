-- The records of the files take the place of the export that is already cut into cells.
WITH catalog_titles AS (
    SELECT row_number() OVER (ORDER BY file_id, record_no) - 1 AS row_ord, *
    FROM (${read_catalog_csv})
)
SELECT f.*, t.title, a.full_name, g.listed_in, c.country
FROM (${build_fact_title}) AS f
JOIN catalog_titles AS t ON t.row_ord = f.show_id
LEFT JOIN (${build_dim_actor}) AS a USING (actor_id)
LEFT JOIN (${build_dim_genre}) AS g USING (listed_in_id)
LEFT JOIN (${build_dim_country}) AS c USING (country_id)
