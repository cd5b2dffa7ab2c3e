WITH changed AS (SELECT * FROM {{changed_since}} WHERE entity = 'filmwork')
SELECT *, (SELECT max(updated_at) FROM changed) AS saved_cursor
FROM {{film_documents}} SEMI JOIN changed USING (id)
