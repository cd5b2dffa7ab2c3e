WITH changed AS (SELECT entity, id FROM catalog_change)
SELECT * FROM {{edited_documents}} SEMI JOIN {{outdated_documents}} USING (index_name, id)
