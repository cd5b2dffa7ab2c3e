WITH changed AS (SELECT * FROM {{changed_since}} WHERE entity = 'person')
SELECT * EXCLUDE (name), (SELECT max(updated_at) FROM changed) AS saved_cursor
FROM {{all_documents}} SEMI JOIN {{outdated_documents}} USING (index_name, id)
