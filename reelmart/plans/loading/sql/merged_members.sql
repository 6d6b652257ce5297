-- The stored members, followed by those that only the new export has.
WITH stored AS (${stored_members}),
unknown AS (
    SELECT * FROM (${list_members}) AS m
    ANTI JOIN stored AS s
        ON s.list_name = m.list_name AND s.member_name IS NOT DISTINCT FROM m.member_name
)
SELECT *, false AS is_new FROM stored
UNION ALL
SELECT list_name,
       coalesce(last_id, 0) + row_number() OVER (PARTITION BY list_name ORDER BY member_id),
       member_name,
       true
FROM unknown
LEFT JOIN (SELECT list_name, max(member_id) AS last_id FROM stored GROUP BY ALL) USING (list_name)
