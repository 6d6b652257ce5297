WITH cells AS (
    SELECT * FROM (SELECT * EXCLUDE (row_ord, release_year, exported_at) FROM catalog_titles)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
counts AS (SELECT column_name, cell, count(*) AS n FROM cells GROUP BY ALL)
SELECT column_name,
       coalesce(max(n) FILTER (cell IS NULL), 0) AS null_count,
       count(cell) AS distinct_count,
       max(length(cell))::INT AS max_length,
       first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM unnest([
    'source_id', 'title_type', 'title', 'director', 'cast_names', 'country', 'date_added', 'rating',
    'duration', 'listed_in', 'description'
]) AS profiled (column_name)
LEFT JOIN counts USING (column_name)
GROUP BY ALL
