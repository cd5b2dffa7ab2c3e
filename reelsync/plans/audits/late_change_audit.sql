WITH marked AS (
    SELECT *, max(updated_at) OVER earlier AS high_water
    FROM (SELECT DISTINCT change_id, entity, id, updated_at FROM catalog_change)
    WINDOW earlier AS (PARTITION BY entity ORDER BY change_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *,
       CASE WHEN updated_at IS NULL THEN 'undated' WHEN updated_at < high_water THEN 'late' ELSE 'tied' END AS problem,
       epoch_us(high_water) - epoch_us(updated_at) AS behind_us
FROM marked
WHERE updated_at IS NULL OR updated_at <= high_water
