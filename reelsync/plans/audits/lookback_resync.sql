WITH cursors AS (SELECT entity, epoch_us(max(updated_at)) AS cursor_us FROM {{entity_rows}} GROUP BY entity),
present AS (
    SELECT entity, id, updated_at, change_id IS NOT NULL AS edited,
           epoch_us(updated_at) - coalesce(cursor_us, 0) AS ahead_us,
           coalesce(ahead_us > -90 * 86400000000, false) AS is_read
    FROM {{catalog_merge_changes}} LEFT JOIN cursors USING (entity)
)
SELECT entity, id, updated_at,
       CASE WHEN ahead_us > 0 THEN 'new'
            WHEN NOT is_read THEN 'missed'
            WHEN edited THEN 'recovered'
            ELSE 'repeated' END AS outcome
FROM present
WHERE edited OR is_read
