SELECT g.id AS genre_id,
       row_number() OVER (PARTITION BY g.id ORDER BY f.rating DESC, f.title NULLS LAST, f.id)::INT AS rank,
       g.title AS genre_name, f.id AS film_id, f.title, f.rating, count(*) OVER (PARTITION BY g.id) AS rated_films
FROM (SELECT DISTINCT * FROM film_genre) l JOIN genre g ON g.id = l.genre_id JOIN film f ON f.id = l.film_id
WHERE f.rating IS NOT NULL
QUALIFY rank <= 20
