WITH changed AS (SELECT * FROM {{entity_rows}} WHERE updated_at > TIMESTAMPTZ '2024-07-01 00:00:00+00')
SELECT *, coalesce((SELECT max(updated_at) FROM changed WHERE entity = d.index_name),
                   TIMESTAMPTZ '2024-07-01 00:00:00+00') AS saved_cursor
FROM {{all_documents}} d SEMI JOIN {{outdated_documents}} USING (index_name, id)
