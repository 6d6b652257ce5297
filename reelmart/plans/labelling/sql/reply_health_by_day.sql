WITH calls AS (
    SELECT *, row_number() OVER (PARTITION BY lookup_key ORDER BY fetched_at, reply_id) AS call_no
    FROM (${reply_labels})
)
SELECT fetched_at::DATE AS fetch_day,
       count(*) AS replies,
       count(*) FILTER (is_failure) AS failed,
       count(*) FILTER (label IS NULL) AS malformed,
       count(DISTINCT lookup_key) AS distinct_keys,
       count(*) FILTER (call_no > 1) AS repeat_calls
FROM calls
GROUP BY ALL
