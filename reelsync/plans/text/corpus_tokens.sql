WITH texts AS (
    SELECT id AS film_id, 'title' AS field, title AS text FROM film
    UNION ALL SELECT id, 'description', description FROM film
),
split AS (
    SELECT film_id, field, regexp_extract_all(lower(text), '[\p{L}\p{N}_]+(?:[''’][\p{L}\p{N}_]+)*') AS tokens
    FROM texts
)
SELECT film_id, field, (generate_subscripts(tokens, 1) - 1)::INT AS position, unnest(tokens) AS token FROM split
