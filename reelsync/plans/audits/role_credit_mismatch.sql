WITH kinds AS (
    SELECT id AS person_id, [lower(trim(title, ' ')) FOR title IN roles] AS listed,
           unnest(['actor', 'writer', 'director']) AS kind,
           len(list_distinct(unnest([films_as_actor, films_as_writer, films_as_director]))) AS films
    FROM {{person_assembly}}
)
SELECT person_id, kind, if(films > 0, 'credit_without_role', 'role_without_credit') AS problem, films
FROM kinds
WHERE list_contains(listed, kind) <> (films > 0)
