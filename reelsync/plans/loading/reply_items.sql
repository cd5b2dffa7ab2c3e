WITH items AS (
    SELECT reply_id, batch_id, received_at, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS item_no
    FROM {{readable_replies}}
)
SELECT reply_id, item_no::INT AS item_no, batch_id, received_at,
       if(json_type(item, '$.index._index') = 'VARCHAR', item ->> '$.index._index', NULL) AS index_name,
       if(json_type(item, '$.index._id') = 'VARCHAR', item ->> '$.index._id', NULL) AS doc_id,
       if(json_type(item, '$.index.status') LIKE '%INT', try_cast(item ->> '$.index.status' AS INT), NULL) AS status,
       if(json_type(item, '$.index.error.type') = 'VARCHAR', item ->> '$.index.error.type', NULL) AS error_type,
       CASE WHEN json_type(item, '$.index.error') = 'VARCHAR' THEN item ->> '$.index.error'
            WHEN json_type(item, '$.index.error.reason') = 'VARCHAR' THEN item ->> '$.index.error.reason' END AS reason,
       coalesce((item -> '$.index.error')::VARCHAR, 'null') NOT IN ('null', 'false', '""', '{}', '[]')
           AND try_cast((item -> '$.index.error')::VARCHAR AS DOUBLE) IS DISTINCT FROM 0 AS failed
FROM items
