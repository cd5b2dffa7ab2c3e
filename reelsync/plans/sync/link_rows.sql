-- The five link tables as one, with the table that each side points at.
SELECT 'film_actor' AS table_name, 'film' AS left_table, film_id AS left_id,
       'person' AS right_table, person_id AS right_id
FROM film_actor
UNION ALL SELECT 'film_writer', 'film', film_id, 'person', person_id FROM film_writer
UNION ALL SELECT 'film_director', 'film', film_id, 'person', person_id FROM film_director
UNION ALL SELECT 'film_genre', 'film', film_id, 'genre', genre_id FROM film_genre
UNION ALL SELECT 'person_role', 'person', person_id, 'role_type', role_id FROM person_role
