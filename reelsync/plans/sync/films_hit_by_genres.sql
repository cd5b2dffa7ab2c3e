SELECT film_id, updated_at, list_sort(list(DISTINCT id)) AS genre_ids,
       row_number() OVER (ORDER BY updated_at NULLS LAST, film_id) AS position
FROM {{changed_links}}
WHERE entity = 'genre'
GROUP BY film_id, updated_at
