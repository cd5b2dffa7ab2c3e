WITH changed AS (
    SELECT entity, id FROM {{entity_rows}}
    WHERE updated_at > if(entity = 'filmwork', TIMESTAMPTZ '1970-01-01 00:00:00+00',
                          TIMESTAMPTZ '2024-12-01 00:00:00+00')
    QUALIFY row_number() OVER (PARTITION BY entity ORDER BY updated_at, id) <= 50
)
SELECT *, EXISTS (FROM changed c WHERE c.entity = d.index_name AND c.id = d.id) AS direct
FROM {{all_documents}} d SEMI JOIN {{outdated_documents}} USING (index_name, id)
