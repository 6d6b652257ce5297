-- Every entry of every list of the new export.
WITH cells AS (
    SELECT row_ord, 'listed_in' AS list_name, listed_in AS cell FROM catalog_titles
    UNION ALL SELECT row_ord, 'country', country FROM catalog_titles
    UNION ALL SELECT row_ord, 'cast_names', cast_names FROM catalog_titles
)
SELECT row_ord, list_name,
       (generate_subscripts(entries, 1) - 1)::INT AS entry_pos,
       unnest(entries) AS entry
FROM (SELECT *, coalesce(string_split(cell, ', '), [NULL]) AS entries FROM cells)
