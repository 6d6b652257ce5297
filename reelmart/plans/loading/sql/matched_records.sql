-- The last record of each title in the new export, with the last stored row of that title, if any.
WITH winners AS (
    SELECT title, title_type, release_year, max(row_ord) AS row_ord
    FROM catalog_titles
    WHERE title IS NOT NULL
    GROUP BY ALL
)
SELECT row_ord, max(show_id) AS show_id
FROM winners AS w
LEFT JOIN star_titles AS t
    ON t.title = w.title
    AND t.title_type IS NOT DISTINCT FROM w.title_type
    AND t.release_year IS NOT DISTINCT FROM w.release_year
GROUP BY ALL
