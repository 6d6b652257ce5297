WITH cells (row_ord, column_name, cell, width) AS (
    SELECT row_ord, list_name, entry, 255 FROM (${list_entries})
    UNION ALL SELECT row_ord, 'title', title, 255 FROM catalog_titles
    UNION ALL SELECT row_ord, 'director', director, 255 FROM catalog_titles
    UNION ALL SELECT row_ord, 'title_type', title_type, 20 FROM catalog_titles
    UNION ALL SELECT row_ord, 'duration', duration, 20 FROM catalog_titles
    UNION ALL SELECT row_ord, 'rating', rating, 10 FROM catalog_titles
)
SELECT row_ord, column_name, 'too_long' AS reason FROM cells WHERE length(cell) > width
UNION
SELECT row_ord, 'date_added', 'bad_date'
FROM (${record_dates})
WHERE date_added IS NOT NULL AND parsed_date IS NULL
