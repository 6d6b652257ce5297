-- Each delivered file with its verdict, its header and its data records as lists of cells.
WITH texts AS (
    SELECT file_id, content,
           regexp_replace(content, '^\x{FEFF}', '') || chr(10) AS text,
           '(?:"(?:[^"]|"")*")?(?:[^",\n][^,\n]*)?' AS cell
    FROM catalog_files
),
lines AS (
    SELECT *,
           regexp_extract_all(text, cell || '(?:,' || cell || ')*\n')
               .list_transform(lambda line: regexp_replace(line, '\r?\n$', ''))
               .list_filter(lambda line: line <> '') AS records
    FROM texts
),
cells AS (
    SELECT *,
           list_transform(records, lambda record:
               regexp_extract_all(',' || record, ',(' || cell || ')', 1).list_transform(lambda raw:
                   replace(regexp_extract(raw, '^"((?:[^"]|"")*)"', 1), '""', '"')
                   || regexp_replace(raw, '^"(?:[^"]|"")*"', '')
               )
           ) AS parsed
    FROM lines
)
SELECT file_id, content, parsed[1] AS header, parsed[2:] AS data_records,
       CASE
           WHEN header IS NULL AND coalesce(regexp_full_match(text, '(\r?\n)*'), true) THEN 'empty'
           WHEN NOT regexp_full_match(text, '(?:' || cell || '[,\n])*') THEN 'cut_off'
           WHEN NOT list_has_all(header, [
               'type', 'title', 'director', 'cast', 'country', 'date_added', 'release_year',
               'rating', 'duration', 'listed_in', 'description'
           ]) THEN 'lacks_column'
           ELSE 'ok'
       END AS verdict
FROM cells
