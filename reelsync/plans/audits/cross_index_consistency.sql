WITH usable AS {{stored_documents}},
by_films AS (SELECT film_id, member_id AS person_id FROM {{stored_members}} WHERE path <> 'genres'),
by_persons AS (
    SELECT listed ->> '$' AS film_id, doc_id AS person_id
    FROM (SELECT doc_id, unnest(json_extract(document, '$.film_ids[*]')) AS listed
          FROM usable WHERE index_name = 'person')
    WHERE json_type(listed) = 'VARCHAR'
)
SELECT * FROM (
    SELECT *, 'filmwork' AS listed_by FROM (FROM by_films EXCEPT FROM by_persons)
    UNION ALL SELECT *, 'person' FROM (FROM by_persons EXCEPT FROM by_films)
)
WHERE film_id IN (SELECT doc_id FROM usable WHERE index_name = 'filmwork')
  AND person_id IN (SELECT doc_id FROM usable WHERE index_name = 'person')
