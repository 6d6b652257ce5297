WITH links AS (
    SELECT 'cast_names' AS list_name, show_id, actor_id AS member_id, id FROM star_facts
    UNION ALL SELECT 'listed_in', show_id, listed_in_id, id FROM star_facts
    UNION ALL SELECT 'country', show_id, country_id, id FROM star_facts
),
names AS (
    SELECT show_id, list_name, member_name, min(id) AS id
    FROM links JOIN (${stored_members}) USING (list_name, member_id)
    WHERE member_name <> ''
    GROUP BY ALL
)
SELECT show_id, nullif(title, '') AS title,
       string_agg(member_name, ', ' ORDER BY id) FILTER (list_name = 'cast_names') AS cast_names,
       string_agg(member_name, ', ' ORDER BY id) FILTER (list_name = 'country') AS country,
       string_agg(member_name, ', ' ORDER BY id) FILTER (list_name = 'listed_in') AS listed_in
FROM star_titles
LEFT JOIN names USING (show_id)
GROUP BY ALL
