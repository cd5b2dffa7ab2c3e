WITH synced AS (WITH changed AS {{changed_since}} SELECT * FROM {{outdated_documents}}),
cursors AS (SELECT entity, max(updated_at) AS reached FROM {{changed_since}} GROUP BY entity),
replayed AS (
    WITH changed AS (
        SELECT * FROM {{entity_rows}} JOIN cursors USING (entity) WHERE updated_at > reached - INTERVAL 168 HOUR
    )
    SELECT * FROM {{outdated_documents}}
)
SELECT *, EXISTS (FROM replayed r WHERE r.index_name = d.index_name AND r.id = d.id) AS replayed
FROM {{all_documents}} d SEMI JOIN (FROM synced UNION FROM replayed) USING (index_name, id)
