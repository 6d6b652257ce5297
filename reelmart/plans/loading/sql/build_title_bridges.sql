WITH links AS (
    SELECT 'actor' AS bridge, show_id, actor_id AS member_id, id FROM star_facts
    UNION ALL SELECT 'genre', show_id, listed_in_id, id FROM star_facts
    UNION ALL SELECT 'country', show_id, country_id, id FROM star_facts
)
SELECT bridge, show_id, member_id,
       (row_number() OVER (PARTITION BY bridge, show_id ORDER BY min(id)) - 1)::INT AS list_pos,
       count(*) AS fact_rows
FROM links
WHERE show_id IS NOT NULL AND member_id IS NOT NULL
GROUP BY bridge, show_id, member_id
