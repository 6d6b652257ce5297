WITH rejected AS (
    SELECT batch_id FROM fact_batches GROUP BY batch_id, id HAVING id IS NULL OR count(*) > 1
),
sound AS (SELECT * FROM fact_batches ANTI JOIN rejected USING (batch_id)),
skipped AS (
    SELECT batch_id FROM sound SEMI JOIN star_facts USING (id)
    UNION
    SELECT batch_id FROM sound QUALIFY rank() OVER (PARTITION BY id ORDER BY batch_id) > 1
)
SELECT batch_id,
       CASE
           WHEN batch_id IN (FROM rejected) THEN 'rejected'
           WHEN batch_id IN (FROM skipped) THEN 'skipped'
           ELSE 'loaded'
       END AS outcome,
       batch_rows,
       if(batch_id IN (FROM rejected UNION FROM skipped), 0, batch_rows) AS appended_rows
FROM (SELECT batch_id, count(*) AS batch_rows FROM fact_batches GROUP BY ALL)
