WITH counts AS (
    SELECT batch_id,
           count(*) AS batch_rows,
           count(*) - count(id) AS null_ids,
           count(id) - count(DISTINCT id) AS repeated_ids,
           count(*) FILTER (id IN (SELECT id FROM star_facts)) AS stored_ids,
           count(*) FILTER (
               (show_id IS NOT NULL AND show_id NOT IN (SELECT show_id FROM star_titles))
               OR (actor_id IS NOT NULL AND actor_id NOT IN (SELECT actor_id FROM star_actors))
               OR (listed_in_id IS NOT NULL AND listed_in_id NOT IN (SELECT listed_in_id FROM star_genres))
               OR (country_id IS NOT NULL AND country_id NOT IN (SELECT country_id FROM star_countries))
           ) AS dangling_rows
    FROM fact_batches
    GROUP BY batch_id
)
SELECT *, null_ids + repeated_ids + stored_ids + dangling_rows = 0 AS passed FROM counts
