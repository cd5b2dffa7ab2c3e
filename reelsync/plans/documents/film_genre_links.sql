SELECT f.id AS film_id, m.member_id AS genre_id, m.name
FROM film f LEFT JOIN {{film_members}} m ON m.film_id = f.id AND m.path = 'genres'
