WITH matching AS (
    SELECT DISTINCT film_id, unnest([left(token, n) FOR n IN generate_series(2, least(length(token), 10))]) AS prefix
    FROM {{corpus_tokens}}
    WHERE field = 'title'
)
SELECT prefix, row_number() OVER (PARTITION BY prefix ORDER BY rating DESC NULLS LAST, film_id)::INT AS rank,
       film_id, title, count(*) OVER (PARTITION BY prefix) AS matches
FROM matching JOIN film ON film.id = film_id
QUALIFY rank <= 5
