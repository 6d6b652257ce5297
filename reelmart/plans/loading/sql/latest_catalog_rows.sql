SELECT row_ord, source_id, title, rating, date_added, count(*) OVER versions_of_title AS versions
FROM catalog_titles
WINDOW versions_of_title AS (PARTITION BY source_id, if(source_id IS NULL, row_ord, 0))
QUALIFY row_number() OVER (versions_of_title ORDER BY exported_at DESC NULLS LAST, row_ord DESC) = 1
