SELECT f.id, f.updated_at, f.rating, f.type, f.title, f.description,
       string_agg(member_id, ',' ORDER BY member_id) FILTER (path = 'genres') AS genres_ids,
       string_agg(name, ',' ORDER BY member_id) FILTER (path = 'genres') AS genres_titles,
       string_agg(member_id, ',' ORDER BY member_id) FILTER (path = 'actors') AS actors_ids,
       string_agg(name, ',' ORDER BY member_id) FILTER (path = 'actors') AS actors_names,
       string_agg(member_id, ',' ORDER BY member_id) FILTER (path = 'writers') AS writers_ids,
       string_agg(name, ',' ORDER BY member_id) FILTER (path = 'writers') AS writers_names,
       string_agg(member_id, ',' ORDER BY member_id) FILTER (path = 'directors') AS directors_ids,
       string_agg(name, ',' ORDER BY member_id) FILTER (path = 'directors') AS directors_names
FROM film f LEFT JOIN {{film_members}} m ON m.film_id = f.id
GROUP BY ALL
