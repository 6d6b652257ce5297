WITH usable AS (
    SELECT lookup_key, last(label ORDER BY fetched_at, reply_id) AS label
    FROM (${reply_labels})
    WHERE NOT is_failure AND label IS NOT NULL
    GROUP BY ALL
)
SELECT actor_id,
       if(a.gender <> ' ', a.gender, coalesce(label, a.gender)) AS gender,
       CASE WHEN a.gender <> ' ' THEN 'kept' WHEN label IS NULL THEN 'pending' ELSE 'labelled' END
           AS outcome
FROM (${keyed_actors}) AS a
LEFT JOIN usable USING (lookup_key)
