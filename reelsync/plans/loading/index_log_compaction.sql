WITH effective AS (
    SELECT *, sent_at >= TIMESTAMPTZ '2024-12-24 00:00:00+00' AS recent
    FROM index_write
    WINDOW in_order AS (PARTITION BY index_name, doc_id ORDER BY write_id)
    QUALIFY row_number() OVER in_order = 1 OR body IS DISTINCT FROM lag(body) OVER in_order
)
SELECT write_id, index_name, doc_id, sent_at, body,
       write_id = max(write_id) OVER (PARTITION BY index_name, doc_id) AS is_current
FROM effective
QUALIFY recent OR write_id = max(write_id) OVER (PARTITION BY index_name, doc_id, recent)
