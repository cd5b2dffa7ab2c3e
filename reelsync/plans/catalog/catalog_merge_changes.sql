WITH snapshot AS {{entity_rows}},
edits AS (
    SELECT entity, id, updated_at,
           if(entity <> 'person', title, NULL) AS title,
           if(entity <> 'person', description, NULL) AS description,
           if(entity = 'filmwork', rating, NULL) AS rating,
           if(entity = 'filmwork', type, NULL) AS type,
           if(entity = 'person', first_name, NULL) AS first_name,
           if(entity = 'person', last_name, NULL) AS last_name,
           if(entity = 'person', birth_day, NULL) AS birth_day,
           change_id
    FROM catalog_change
    WHERE entity IN ('filmwork', 'person', 'genre')
    QUALIFY row_number() OVER (PARTITION BY entity, id ORDER BY change_id DESC) = 1
)
SELECT *, 'updated' AS action FROM edits SEMI JOIN snapshot USING (entity, id)
UNION ALL SELECT *, 'inserted' FROM edits ANTI JOIN snapshot USING (entity, id)
UNION ALL SELECT *, NULL, 'kept' FROM snapshot ANTI JOIN edits USING (entity, id)
