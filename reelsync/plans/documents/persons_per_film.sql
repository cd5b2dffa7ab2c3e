SELECT id, actors, writers, directors FROM {{film_assembly}}
