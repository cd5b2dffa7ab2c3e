SELECT 'filmwork' AS index_name, id, to_json(d)::VARCHAR AS document FROM {{film_documents}} d
UNION ALL SELECT 'person', id, to_json(d)::VARCHAR FROM {{person_documents}} d
UNION ALL SELECT 'genre', id, to_json(d)::VARCHAR FROM {{genre_documents}} d
