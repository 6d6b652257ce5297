SELECT row_ord, entry_pos, entry FROM (${list_entries}) WHERE list_name = 'cast_names'
