SELECT id AS film_id, title, row_number() OVER in_order AS position,
       (row_number() OVER in_order - 1) // 50 + 1 AS page_no,
       nullif(count(title) OVER (PARTITION BY title), 0) AS same_title
FROM film
WINDOW in_order AS (ORDER BY title NULLS LAST, id)
