SELECT p.id AS person_id, c.path, c.film_id FROM person p LEFT JOIN {{credit_links}} c ON c.person_id = p.id
