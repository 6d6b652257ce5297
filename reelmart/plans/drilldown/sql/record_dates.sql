SELECT row_ord, date_added,
       CASE
           WHEN contains(text, '0000') THEN NULL
           WHEN regexp_full_match(text, '[A-Za-z]+ [0-9]{1,2}, [0-9]{4}')
               THEN try_strptime(text, '%B %d, %Y')
           WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               THEN try_strptime(text, '%Y-%m-%d')
       END::DATE AS parsed_date
FROM (SELECT *, trim(date_added, ' ') AS text FROM catalog_titles)
