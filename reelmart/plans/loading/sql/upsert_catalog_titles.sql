WITH winners AS (
    SELECT row_ord, show_id, title, title_type, director, release_year, rating, duration,
           parsed_date AS date_added, description
    FROM (${matched_records})
    JOIN catalog_titles USING (row_ord)
    JOIN (${record_dates}) USING (row_ord)
),
updated AS (
    SELECT * EXCLUDE (row_ord) FROM winners WHERE show_id IS NOT NULL
    EXCEPT
    SELECT * FROM star_titles
)
SELECT *, 'unchanged' AS outcome FROM star_titles ANTI JOIN updated USING (show_id)
UNION ALL
SELECT *, 'updated' FROM updated
UNION ALL
SELECT (SELECT coalesce(max(show_id), -1) FROM star_titles) + row_number() OVER (ORDER BY row_ord),
       * EXCLUDE (row_ord, show_id),
       'inserted'
FROM winners
WHERE show_id IS NULL
