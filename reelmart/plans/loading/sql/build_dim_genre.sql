SELECT member_id AS listed_in_id, member_name AS listed_in
FROM (${list_members})
WHERE list_name = 'listed_in'
