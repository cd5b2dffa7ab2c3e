SELECT film_id, path, (row_number() OVER (PARTITION BY film_id, path ORDER BY member_id) - 1)::INT AS ordinal,
       member_id, name
FROM {{film_members}}
