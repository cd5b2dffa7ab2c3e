-- The objects with a string id in the member arrays of the stored film documents.
WITH paths AS (
    SELECT doc_id AS film_id, document, unnest(['genres', 'actors', 'writers', 'directors']) AS path
    FROM {{stored_documents}}
    WHERE index_name = 'filmwork'
),
members AS (
    SELECT film_id, path, unnest(json_extract(json_extract(document, '$.' || path), '$[*]')) AS member FROM paths
)
SELECT film_id, path, member ->> '$.id' AS member_id,
       if(json_type(member, '$.name') = 'VARCHAR', member ->> '$.name', NULL) AS name
FROM members
WHERE json_type(member, '$.id') = 'VARCHAR'
