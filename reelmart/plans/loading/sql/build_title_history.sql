WITH compared AS (
    SELECT *, if(source_id IS NULL, row_ord, NULL) AS alone,
           lag(r) OVER (PARTITION BY source_id, alone ORDER BY exported_at NULLS FIRST, row_ord) AS was
    FROM catalog_titles AS r
),
changes AS (
    SELECT row_ord, source_id, alone, exported_at, if(was IS NULL, NULL, concat_ws(
        ',',
        if(title_type IS DISTINCT FROM was.title_type, 'title_type', NULL),
        if(title IS DISTINCT FROM was.title, 'title', NULL),
        if(director IS DISTINCT FROM was.director, 'director', NULL),
        if(cast_names IS DISTINCT FROM was.cast_names, 'cast_names', NULL),
        if(country IS DISTINCT FROM was.country, 'country', NULL),
        if(date_added IS DISTINCT FROM was.date_added, 'date_added', NULL),
        if(release_year IS DISTINCT FROM was.release_year, 'release_year', NULL),
        if(rating IS DISTINCT FROM was.rating, 'rating', NULL),
        if(duration IS DISTINCT FROM was.duration, 'duration', NULL),
        if(listed_in IS DISTINCT FROM was.listed_in, 'listed_in', NULL),
        if(description IS DISTINCT FROM was.description, 'description', NULL)
    )) AS changed_columns
    FROM compared
)
SELECT row_ord, source_id, (row_number() OVER versions)::INT AS version_no, exported_at AS valid_from,
       lead(exported_at) OVER versions AS valid_to, lead(row_ord) OVER versions IS NULL AS is_current, changed_columns
FROM changes
WHERE changed_columns IS DISTINCT FROM ''
WINDOW versions AS (PARTITION BY source_id, alone ORDER BY exported_at NULLS FIRST, row_ord)
