WITH members AS (
    SELECT list_name, member_name, max(member_id) AS member_id FROM (${merged_members}) GROUP BY ALL
)
SELECT * REPLACE (
    id + 1 + (SELECT coalesce(max(id), -1) FROM star_facts) AS id,
    show_id + 1 + (SELECT coalesce(max(show_id), -1) FROM star_titles) AS show_id
)
FROM (${entry_combinations})
