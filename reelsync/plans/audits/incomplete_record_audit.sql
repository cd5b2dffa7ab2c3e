WITH films AS {{film_assembly}}, persons AS {{person_assembly}}, entities AS {{entity_rows}}
SELECT entity, id, 'undated' AS problem FROM entities WHERE updated_at IS NULL
UNION ALL SELECT entity, id, 'no_name' FROM entities WHERE coalesce(title, first_name || last_name) IS NULL
UNION ALL SELECT entity, id, 'comma_in_name' FROM entities
          WHERE entity <> 'filmwork' AND contains(concat(title, first_name, last_name), ',')
UNION ALL SELECT 'filmwork', id, 'no_rating' FROM films WHERE rating IS NULL
UNION ALL SELECT 'filmwork', id, 'no_genres' FROM films WHERE len(genres) = 0
UNION ALL SELECT 'filmwork', id, 'no_actors' FROM films WHERE len(actors) = 0
UNION ALL SELECT 'filmwork', id, 'no_writers' FROM films WHERE len(writers) = 0
UNION ALL SELECT 'filmwork', id, 'no_directors' FROM films WHERE len(directors) = 0
UNION ALL SELECT 'person', id, 'no_roles' FROM persons WHERE len(roles) = 0
