-- The documents to rebuild for a relation changed (entity, id), which the enclosing statement defines.
SELECT entity AS index_name, id FROM changed
UNION
SELECT 'filmwork', film_id FROM {{member_links}} SEMI JOIN changed USING (entity, id)
