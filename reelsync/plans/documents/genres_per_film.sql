SELECT id, genres FROM {{film_assembly}}
