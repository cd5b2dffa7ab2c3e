-- The documents of all three indexes, with nulls in the fields that an index lacks.
SELECT 'filmwork' AS index_name, * FROM {{film_documents}}
UNION ALL BY NAME SELECT 'person' AS index_name, * FROM {{person_documents}}
UNION ALL BY NAME SELECT 'genre' AS index_name, * FROM {{genre_documents}}
