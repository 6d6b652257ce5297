WITH winners AS (
    SELECT row_ord, coalesce(
        show_id,
        (SELECT coalesce(max(show_id), -1) FROM (SELECT show_id FROM star_titles UNION SELECT show_id FROM star_facts))
            + row_number() OVER (PARTITION BY show_id ORDER BY row_ord)
    ) AS show_id
    FROM (${matched_records})
),
entries AS (${list_entries})
SELECT show_id, a.entry AS full_name, g.entry AS listed_in, c.entry AS country
FROM winners
JOIN (SELECT * FROM entries WHERE list_name = 'cast_names') AS a USING (row_ord)
JOIN (SELECT * FROM entries WHERE list_name = 'listed_in') AS g USING (row_ord)
JOIN (SELECT * FROM entries WHERE list_name = 'country') AS c USING (row_ord)
UNION ALL
SELECT show_id, full_name, listed_in, country
FROM star_facts
ANTI JOIN winners USING (show_id)
LEFT JOIN star_actors USING (actor_id)
LEFT JOIN star_genres USING (listed_in_id)
LEFT JOIN star_countries USING (country_id)
