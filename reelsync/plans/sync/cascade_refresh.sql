WITH changed AS (SELECT * FROM {{changed_since}} WHERE entity <> 'filmwork')
SELECT * FROM {{film_documents}} WHERE id IN (SELECT id FROM {{outdated_documents}} WHERE index_name = 'filmwork')
