SELECT row_ord, e.list_name, entry_pos, entry, max(member_id) AS member_id
FROM (${list_entries}) AS e
LEFT JOIN (${stored_members}) AS s ON s.list_name = e.list_name AND s.member_name = e.entry
GROUP BY ALL
