WITH bodies AS (FROM bulk_reply)
SELECT reply_id, batch_id, received_at, json_extract(document, '$.items[*]') AS items
FROM {{parsed_bodies}}
WHERE json_type(document, '$.items') = 'ARRAY'
