SELECT member_id AS country_id, member_name AS country
FROM (${list_members})
WHERE list_name = 'country'
