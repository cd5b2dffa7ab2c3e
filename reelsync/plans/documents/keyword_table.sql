SELECT index_name, 'id' AS field, id AS value, id FROM {{document_ids}}
UNION SELECT 'filmwork', 'title.raw', title, id FROM film WHERE title IS NOT NULL
UNION SELECT 'filmwork', path || '.id', member_id, film_id FROM {{film_members}}
UNION SELECT 'person', 'film_ids', unnest(film_ids), id FROM {{person_documents}}
