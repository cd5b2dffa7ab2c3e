-- All documents over a relation new_links (table_name, left_id, right_id), which the enclosing statement defines.
WITH film_actor (film_id, person_id) AS (SELECT left_id, right_id FROM new_links WHERE table_name = 'film_actor'),
film_writer (film_id, person_id) AS (SELECT left_id, right_id FROM new_links WHERE table_name = 'film_writer'),
film_director (film_id, person_id) AS (SELECT left_id, right_id FROM new_links WHERE table_name = 'film_director'),
film_genre (film_id, genre_id) AS (SELECT left_id, right_id FROM new_links WHERE table_name = 'film_genre'),
person_role (person_id, role_id) AS (SELECT left_id, right_id FROM new_links WHERE table_name = 'person_role')
SELECT * FROM {{all_documents}}
