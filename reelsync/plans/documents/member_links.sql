-- Every link from a film to a person or genre, whether or not its ends exist.
SELECT film_id, 'person' AS entity, person_id AS id FROM {{credit_links}}
UNION ALL SELECT film_id, 'genre', genre_id FROM film_genre
