-- The newest reply for each key.
SELECT * FROM (${reply_labels})
QUALIFY row_number() OVER (PARTITION BY lookup_key ORDER BY fetched_at DESC, reply_id DESC) = 1
