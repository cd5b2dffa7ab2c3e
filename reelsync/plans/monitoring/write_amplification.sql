WITH changes AS (SELECT *, make_timestamp(epoch_us(committed_at))::DATE AS day FROM catalog_change),
reach AS (SELECT id AS film_id, 'filmwork' AS entity, id FROM film UNION SELECT * FROM {{member_links}}),
days AS (
    SELECT day, count(DISTINCT change_id) AS changes,
           count(DISTINCT film_id) FILTER (entity = 'filmwork') AS direct_films,
           count(DISTINCT film_id) FILTER (entity = 'person') AS via_persons,
           count(DISTINCT film_id) FILTER (entity = 'genre') AS via_genres,
           count(DISTINCT film_id) AS distinct_films
    FROM changes LEFT JOIN (FROM reach WHERE film_id IN (SELECT id FROM film)) USING (entity, id)
    GROUP BY day
)
SELECT *, direct_films + via_persons + via_genres - distinct_films AS saved_writes FROM days
