SELECT id, genres, rating::DOUBLE AS rating, type, title, description,
       [m.name FOR m IN directors IF m.name IS NOT NULL] AS directors_names,
       [m.name FOR m IN genres IF m.name IS NOT NULL] AS genres_names,
       [m.name FOR m IN actors IF m.name IS NOT NULL] AS actors_names,
       [m.name FOR m IN writers IF m.name IS NOT NULL] AS writers_names,
       actors, writers, directors
FROM {{film_assembly}}
