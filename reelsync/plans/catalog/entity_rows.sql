-- All films, persons and genres, with nulls in the columns that a table lacks.
SELECT entity, id, updated_at, title, description, rating, type, first_name, last_name, birth_day
FROM (
    SELECT 'filmwork' AS entity, * FROM film
    UNION ALL BY NAME SELECT 'person' AS entity, * FROM person
    UNION ALL BY NAME SELECT 'genre' AS entity, * FROM genre
)
