WITH tidied AS (
    SELECT show_id, title_type,
           coalesce(duration IS NULL AND regexp_full_match(t.rating, '[0-9]+ min'), false) AS shifted,
           upper(trim(t.rating, ' ')) AS rating,
           lower(regexp_replace(if(shifted, t.rating, duration), '[ \t\r\n]', '', 'g')) AS text,
           regexp_replace(text, '[0-9]{1,4}', 'N', 'g') AS shape,
           regexp_extract_all(text, '[0-9]{1,4}')::INT[] AS numbers
    FROM star_titles AS t
)
SELECT show_id, shifted,
       if((${rating_is_valid}), rating, NULL) AS rating,
       CASE
           WHEN shape = 'Nmin' OR (shape = 'N' AND title_type = 'Movie') THEN numbers[1]
           WHEN shape = 'NhNm' THEN 60 * numbers[1] + numbers[2]
       END AS minutes,
       CASE
           WHEN shape IN ('Nseason', 'Nseasons') OR (shape = 'N' AND title_type = 'TV Show')
               THEN numbers[1]
       END AS seasons
FROM tidied
