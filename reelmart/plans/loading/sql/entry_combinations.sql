-- The facts of the new export, numbered from 0, with the keys of the enclosing query's "members".
WITH keyed AS (
    SELECT e.*, member_id
    FROM (${list_entries}) AS e
    LEFT JOIN members AS m ON m.list_name = e.list_name AND m.member_name = e.entry
)
SELECT row_number() OVER (ORDER BY row_ord, g.entry_pos, c.entry_pos, a.entry_pos) - 1 AS id,
       dense_rank() OVER (ORDER BY row_ord) - 1 AS show_id,
       a.member_id AS actor_id,
       g.member_id AS listed_in_id,
       c.member_id AS country_id
FROM (SELECT * FROM keyed WHERE list_name = 'listed_in') AS g
JOIN (SELECT * FROM keyed WHERE list_name = 'country') AS c USING (row_ord)
JOIN (SELECT * FROM keyed WHERE list_name = 'cast_names') AS a USING (row_ord)
