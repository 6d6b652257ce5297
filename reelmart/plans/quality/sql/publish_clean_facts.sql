WITH checked AS (
    SELECT id,
           min(id) OVER (PARTITION BY f.show_id, actor_id, listed_in_id, country_id) AS first_id,
           t.show_id IS NOT NULL AS has_title,
           id IN (SELECT row_id FROM (${strict_findings}) WHERE bad_key IS NOT NULL) AS dangles
    FROM star_facts AS f
    LEFT JOIN star_titles AS t ON t.show_id = f.show_id
)
SELECT id,
       CASE
           WHEN NOT has_title THEN 'no_title'
           WHEN dangles THEN 'orphan'
           WHEN first_id < id THEN 'repeat'
           ELSE 'clean'
       END AS verdict,
       if(verdict = 'repeat', first_id, NULL) AS kept_id
FROM checked
