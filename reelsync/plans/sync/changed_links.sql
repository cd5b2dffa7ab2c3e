-- Each link from an existing film, with that film's own time, to a changed person or genre.
SELECT l.film_id, f.updated_at, l.entity, l.id
FROM {{member_links}} l JOIN film f ON f.id = l.film_id
SEMI JOIN {{changed_since}} c ON c.entity = l.entity AND c.id = l.id
