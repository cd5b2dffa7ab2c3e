-- Follows the old loader page by page: a page holds 50 rows, and the next starts after the last row of its final time.
WITH RECURSIVE numbered AS (
    SELECT entity, id, updated_at, row_number() OVER (PARTITION BY entity ORDER BY updated_at, id) AS place,
           count(*) OVER (PARTITION BY entity ORDER BY updated_at) AS tie_end
    FROM {{entity_rows}}
    WHERE updated_at > TIMESTAMPTZ '1970-01-01 00:00:00+00'
),
pages AS (
    SELECT entity, 1::BIGINT AS page_no, updated_at, place, tie_end FROM numbered WHERE place = 50
    UNION ALL
    SELECT n.entity, p.page_no + 1, n.updated_at, n.place, n.tie_end
    FROM pages p JOIN numbered n ON n.entity = p.entity AND n.place = p.tie_end + 50
)
SELECT entity, n.id, updated_at, p.page_no
FROM numbered n JOIN pages p USING (entity, updated_at)
WHERE n.place > p.place
