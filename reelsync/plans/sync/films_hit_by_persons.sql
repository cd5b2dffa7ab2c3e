SELECT film_id, updated_at, count(DISTINCT id) AS changed_persons,
       row_number() OVER (ORDER BY updated_at NULLS LAST, film_id) AS position
FROM {{changed_links}}
WHERE entity = 'person'
GROUP BY film_id, updated_at
