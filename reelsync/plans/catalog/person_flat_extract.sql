SELECT id, updated_at, first_name || ' ' || last_name AS full_name, birth_day AS birth,
       list_aggregate(roles, 'string_agg', ',') AS roles,
       list_aggregate(films_as_actor, 'string_agg', ',') AS films_as_actor,
       list_aggregate(films_as_writer, 'string_agg', ',') AS films_as_writer,
       list_aggregate(films_as_director, 'string_agg', ',') AS films_as_director
FROM {{person_assembly}}
