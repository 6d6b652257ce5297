WITH records AS (
    SELECT file_id, header,
           generate_subscripts(data_records, 1) - 1 AS record_no,
           list_transform(unnest(data_records), lambda cell: nullif(cell, '')) AS cells
    FROM (${parsed_files})
    WHERE verdict = 'ok'
)
SELECT file_id, record_no,
       cells[list_position(header, 'type')] AS title_type,
       cells[list_position(header, 'title')] AS title,
       cells[list_position(header, 'director')] AS director,
       cells[list_position(header, 'cast')] AS cast_names,
       cells[list_position(header, 'country')] AS country,
       cells[list_position(header, 'date_added')] AS date_added,
       try_cast(regexp_extract(cells[list_position(header, 'release_year')], '^[0-9]{1,4}$') AS INT)
           AS release_year,
       cells[list_position(header, 'rating')] AS rating,
       cells[list_position(header, 'duration')] AS duration,
       cells[list_position(header, 'listed_in')] AS listed_in,
       cells[list_position(header, 'description')] AS description
FROM records
WHERE len(cells) <= len(header)
