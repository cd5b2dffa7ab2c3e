WITH answers AS (
    SELECT * FROM {{readable_replies}} QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY reply_id DESC) = 1
),
items AS {{reply_items}},
batches AS (
    SELECT b.batch_id,
           (SELECT count(*) FROM index_write WHERE batch_id = b.batch_id) AS sent,
           (SELECT count(*) FROM bulk_reply WHERE batch_id = b.batch_id) AS attempts,
           (SELECT count(*) FROM items i WHERE i.reply_id = a.reply_id AND NOT i.failed) AS acknowledged,
           (SELECT count(*) FROM items i WHERE i.reply_id = a.reply_id AND i.failed) AS failed,
           a.received_at AS answered_at
    FROM (SELECT batch_id FROM index_write UNION SELECT batch_id FROM bulk_reply) b LEFT JOIN answers a USING (batch_id)
)
SELECT *, CASE WHEN attempts = 0 THEN 'no_reply'
               WHEN answered_at IS NULL THEN 'no_answer'
               WHEN acknowledged + failed <> sent THEN 'count_mismatch'
               WHEN failed > 0 THEN 'with_errors'
               ELSE 'complete' END AS outcome
FROM batches
