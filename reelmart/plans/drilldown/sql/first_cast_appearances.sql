SELECT member_name AS full_name, row_ord, entry_pos
FROM (${list_members})
WHERE list_name = 'cast_names'
