WITH gaps AS (
    SELECT *, epoch_us(updated_at)
              - epoch_us(lag(updated_at) OVER (PARTITION BY entity, id ORDER BY updated_at)) AS gap_us
    FROM (SELECT DISTINCT change_id, entity, id, updated_at FROM catalog_change WHERE updated_at IS NOT NULL)
),
numbered AS (
    SELECT *, count(*) FILTER (gap_us > 300000000) OVER (PARTITION BY entity, id ORDER BY updated_at) AS burst FROM gaps
)
SELECT entity, id, min(updated_at) AS started_at, max(updated_at) AS ended_at, count(*) AS changes,
       max(change_id) AS last_change_id
FROM numbered
GROUP BY entity, id, burst
