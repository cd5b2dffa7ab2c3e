-- The three credit tables as one, tagged with the member array that each fills.
SELECT 'actors' AS path, film_id, person_id FROM film_actor
UNION ALL SELECT 'writers', film_id, person_id FROM film_writer
UNION ALL SELECT 'directors', film_id, person_id FROM film_director
