SELECT DISTINCT film_id, path, member_id, if(e.id IS NULL, 'deleted', 'renamed') AS problem,
       coalesce(e.title, e.first_name || ' ' || e.last_name) AS current_name
FROM {{stored_members}} m
LEFT JOIN {{entity_rows}} e ON e.id = m.member_id AND e.entity = if(m.path = 'genres', 'genre', 'person')
WHERE e.id IS NULL OR m.name IS DISTINCT FROM current_name
