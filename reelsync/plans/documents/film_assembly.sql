WITH members AS (SELECT film_id, path, member_id, {'id': member_id, 'name': name} AS member FROM {{film_members}})
SELECT f.*,
       coalesce(list(member ORDER BY member_id) FILTER (path = 'genres'), []) AS genres,
       coalesce(list(member ORDER BY member_id) FILTER (path = 'actors'), []) AS actors,
       coalesce(list(member ORDER BY member_id) FILTER (path = 'writers'), []) AS writers,
       coalesce(list(member ORDER BY member_id) FILTER (path = 'directors'), []) AS directors
FROM film f LEFT JOIN members m ON m.film_id = f.id
GROUP BY ALL
