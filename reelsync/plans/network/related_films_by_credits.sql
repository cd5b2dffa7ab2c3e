WITH edges AS {{credit_edges}}
SELECT a.film_id, row_number() OVER (PARTITION BY a.film_id ORDER BY count(*) DESC, b.film_id)::INT AS rank,
       b.film_id AS related_id, count(*) AS shared
FROM edges a JOIN edges b ON a.person_id = b.person_id AND a.film_id <> b.film_id
GROUP BY a.film_id, b.film_id
HAVING count(*) >= 2
QUALIFY rank <= 5
