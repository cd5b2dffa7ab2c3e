WITH numbered AS (
    SELECT entity, id, updated_at, row_number() OVER (PARTITION BY entity ORDER BY updated_at, id) AS place
    FROM {{entity_rows}}
    WHERE updated_at IS NOT NULL
)
SELECT entity, (place - 1) // 50 + 1 AS page_no, count(*) AS row_count,
       min(updated_at) AS first_updated_at, arg_min(id, place) AS first_id,
       max(updated_at) AS last_updated_at, arg_max(id, place) AS last_id
FROM numbered
GROUP BY ALL
