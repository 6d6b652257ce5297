SELECT show_id,
       count(*) AS fact_rows,
       count(DISTINCT [actor_id, listed_in_id, country_id]) AS combinations,
       count(DISTINCT [actor_id]) * count(DISTINCT [listed_in_id]) * count(DISTINCT [country_id])
           AS expected_rows
FROM star_facts
WHERE show_id IS NOT NULL
GROUP BY show_id
HAVING fact_rows <> combinations OR fact_rows <> expected_rows
UNION ALL
SELECT show_id, 0, 0, 1 FROM star_titles ANTI JOIN star_facts USING (show_id)
