-- The distinct members of each list, numbered by their first appearance.
WITH firsts AS (
    SELECT *, if(list_name = 'cast_names', coalesce(entry, ''), entry) AS member_name
    FROM (${list_entries})
    QUALIFY row_number() OVER (PARTITION BY list_name, member_name ORDER BY row_ord, entry_pos) = 1
)
SELECT list_name, member_name, row_ord, entry_pos,
       row_number() OVER (PARTITION BY list_name ORDER BY row_ord, entry_pos) AS member_id
FROM firsts
