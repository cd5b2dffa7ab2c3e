-- One row per member of each film document.
SELECT c.film_id, c.path, p.id AS member_id, p.first_name || ' ' || p.last_name AS name
FROM {{credit_links}} c JOIN person p ON p.id = c.person_id JOIN film f ON f.id = c.film_id
UNION ALL
SELECT l.film_id, 'genres', g.id, g.title
FROM film_genre l JOIN genre g ON g.id = l.genre_id JOIN film f ON f.id = l.film_id
