-- Each reply once, with the label that it gives.
SELECT DISTINCT reply_id, lookup_key, fetched_at,
       status IS DISTINCT FROM 200 AS is_failure,
       CASE
           WHEN is_failure THEN ' '
           WHEN json_type(document, '$.data.FGNL.gender') = 'VARCHAR'
               THEN json_extract_string(document, '$.data.FGNL.gender')
       END AS label
FROM (SELECT *, if(json_valid(body), body, '{}') AS document FROM name_replies)
