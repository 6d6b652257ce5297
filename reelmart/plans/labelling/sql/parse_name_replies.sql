SELECT reply_id, lookup_key,
       CASE WHEN is_failure THEN 'failed' WHEN label IS NULL THEN 'malformed' ELSE 'answered' END
           AS outcome,
       label AS gender
FROM (${reply_labels})
