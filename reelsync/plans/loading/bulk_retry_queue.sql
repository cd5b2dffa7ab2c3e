WITH answers AS (
    SELECT * FROM {{reply_items}}
    QUALIFY row_number() OVER (PARTITION BY batch_id, index_name, doc_id ORDER BY reply_id DESC, item_no DESC) = 1
)
SELECT index_name, doc_id, write_id, batch_id, if(reply_id IS NULL, 'unanswered', 'transient') AS cause, status, body
FROM {{last_writes}} LEFT JOIN answers USING (batch_id, index_name, doc_id)
WHERE reply_id IS NULL OR status = 429 OR status >= 500
