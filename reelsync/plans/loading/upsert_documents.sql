SELECT index_name, doc_id, write_id, batch_id, body,
       CASE WHEN sent_at < TIMESTAMPTZ '2024-12-16 00:00:00+00' THEN 'kept'
            WHEN min(sent_at) OVER (PARTITION BY index_name, doc_id) < TIMESTAMPTZ '2024-12-16 00:00:00+00'
                THEN 'replaced'
            ELSE 'inserted' END AS action
FROM index_write
QUALIFY row_number() OVER (PARTITION BY index_name, doc_id ORDER BY write_id DESC) = 1
