WITH old AS (SELECT id, to_json(d) AS document FROM {{all_documents}} d WHERE index_name = 'filmwork'),
new AS (SELECT id, to_json(d) AS document FROM {{edited_documents}} d WHERE index_name = 'filmwork'),
fields AS (
    SELECT id, unnest(json_keys(new.document)) AS field, old.document AS before, new.document AS after
    FROM new JOIN old USING (id)
    WHERE old.document::VARCHAR <> new.document::VARCHAR
)
SELECT id AS film_id, 'changed' AS action, list(field ORDER BY field) AS changed_fields
FROM fields
WHERE json_extract(before, field)::VARCHAR IS DISTINCT FROM json_extract(after, field)::VARCHAR
GROUP BY id
UNION ALL
SELECT id, 'added', [] FROM new ANTI JOIN old USING (id)
