SELECT member_id AS actor_id,
       member_name AS full_name,
       split_part(member_name, ' ', 1) AS first_name,
       replace(regexp_replace(member_name, '^[^ ]*', ''), ' ', '') AS last_name
FROM (${list_members})
WHERE list_name = 'cast_names'
