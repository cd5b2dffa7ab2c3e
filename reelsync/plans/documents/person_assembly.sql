SELECT p.*,
       ARRAY(SELECT r.title FROM person_role l JOIN role_type r ON r.id = l.role_id
             WHERE l.person_id = p.id AND r.title IS NOT NULL ORDER BY r.title) AS roles,
       ARRAY(SELECT film_id FROM film_actor WHERE person_id = p.id ORDER BY film_id) AS films_as_actor,
       ARRAY(SELECT film_id FROM film_writer WHERE person_id = p.id ORDER BY film_id) AS films_as_writer,
       ARRAY(SELECT film_id FROM film_director WHERE person_id = p.id ORDER BY film_id) AS films_as_director
FROM person p
