SELECT film_id, updated_at, count(*) AS changed_links,
       row_number() OVER (ORDER BY updated_at NULLS LAST, film_id) AS position
FROM {{changed_links}}
GROUP BY film_id, updated_at
