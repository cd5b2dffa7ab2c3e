WITH changed AS (SELECT * FROM {{changed_since}} WHERE entity = 'genre')
SELECT * EXCLUDE (full_name, roles, film_ids, birth_day), (SELECT max(updated_at) FROM changed) AS saved_cursor
FROM {{all_documents}} SEMI JOIN {{outdated_documents}} USING (index_name, id)
