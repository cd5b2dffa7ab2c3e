SELECT entity, hour_start, count(*) AS changes, count(DISTINCT id) AS ids, count(*) - count(updated_at) AS undated,
       max(max(updated_at)) OVER (PARTITION BY entity ORDER BY hour_start) AS cursor_at
FROM (
    SELECT DISTINCT change_id, entity, id, updated_at, time_bucket(INTERVAL 1 HOUR, committed_at, 'UTC') AS hour_start
    FROM catalog_change
)
GROUP BY entity, hour_start
