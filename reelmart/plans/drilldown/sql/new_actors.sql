WITH merged AS (${merge_dimension_members}),
exported AS (${build_dim_actor})
SELECT member_id AS actor_id, full_name, first_name, last_name, NULL::VARCHAR AS gender
FROM merged
JOIN exported ON member_name = full_name
WHERE dimension = 'actor' AND is_new
