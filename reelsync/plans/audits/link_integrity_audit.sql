WITH links (link_table, left_table, right_table, left_id, right_id) AS (
    SELECT 'film_actor', 'film', 'person', film_id, person_id FROM film_actor
    UNION ALL SELECT 'film_writer', 'film', 'person', film_id, person_id FROM film_writer
    UNION ALL SELECT 'film_director', 'film', 'person', film_id, person_id FROM film_director
    UNION ALL SELECT 'film_genre', 'film', 'genre', film_id, genre_id FROM film_genre
    UNION ALL SELECT 'person_role', 'person', 'role_type', person_id, role_id FROM person_role
),
known (name, id) AS (
    SELECT 'film', id FROM film
    UNION ALL SELECT 'person', id FROM person
    UNION ALL SELECT 'genre', id FROM genre
    UNION ALL SELECT 'role_type', id FROM role_type
)
SELECT link_table, left_id, right_id, count(*) AS row_count,
       count(l.id) = 0 AS left_missing, count(r.id) = 0 AS right_missing
FROM links
LEFT JOIN known l ON l.name = left_table AND l.id = left_id
LEFT JOIN known r ON r.name = right_table AND r.id = right_id
GROUP BY link_table, left_id, right_id
HAVING row_count > 1 OR left_missing OR right_missing
