WITH sizes AS (
    SELECT row_ord, genre_entries::BIGINT * country_entries * actor_entries AS facts
    FROM (${record_list_lengths})
)
SELECT row_ord,
       row_number() OVER (ORDER BY row_ord) - 1 AS show_id,
       (sum(facts) OVER (ORDER BY row_ord) - facts)::BIGINT AS first_id
FROM sizes
