SELECT id, first_name || ' ' || last_name AS full_name, roles,
       list_sort(list_distinct(films_as_actor || films_as_writer || films_as_director)) AS film_ids,
       strftime(birth_day, '%Y-%m-%d') AS birth_day
FROM {{person_assembly}}
