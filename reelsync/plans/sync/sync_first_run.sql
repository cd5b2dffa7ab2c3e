WITH changed AS (SELECT * FROM {{entity_rows}} WHERE updated_at > TIMESTAMPTZ '1970-01-01 00:00:00+00')
SELECT *, (SELECT max(updated_at) FROM changed WHERE entity = d.index_name) AS saved_cursor
FROM {{all_documents}} d SEMI JOIN {{outdated_documents}} USING (index_name, id)
