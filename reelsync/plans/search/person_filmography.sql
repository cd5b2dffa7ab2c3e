WITH credited AS (
    SELECT person_id, film_id, rating, list(path) AS paths
    FROM {{credit_links}} JOIN film ON film.id = film_id
    GROUP BY ALL
)
SELECT p.id AS person_id,
       count(*) FILTER (list_contains(paths, 'actors')) AS acted,
       count(*) FILTER (list_contains(paths, 'writers')) AS wrote,
       count(*) FILTER (list_contains(paths, 'directors')) AS directed,
       count(film_id) AS films,
       avg(rating)::DOUBLE AS mean_rating,
       coalesce(list(film_id ORDER BY rating DESC NULLS LAST, film_id)
                FILTER (film_id IS NOT NULL), [])[:3] AS known_for
FROM person p LEFT JOIN credited ON credited.person_id = p.id
GROUP BY p.id
