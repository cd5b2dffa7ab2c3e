SELECT write_id, index_name, doc_id, count(*) FILTER (failed) AS failures,
       min(received_at) FILTER (NOT failed) AS acked_at, epoch_us(acked_at) - epoch_us(sent_at) AS wait_us
FROM index_write LEFT JOIN {{reply_items}} USING (batch_id, index_name, doc_id)
GROUP BY write_id, index_name, doc_id, sent_at
