SELECT id, films_as_actor, films_as_writer, films_as_director FROM {{person_assembly}}
