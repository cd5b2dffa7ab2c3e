-- All documents of the catalog as it stands after the logged edits.
WITH merged AS {{catalog_merge_changes}}
SELECT * FROM (
    WITH film AS (SELECT id, title, description, rating, type, updated_at FROM merged WHERE entity = 'filmwork'),
    person AS (SELECT id, first_name, last_name, birth_day, updated_at FROM merged WHERE entity = 'person'),
    genre AS (SELECT id, title, description, updated_at FROM merged WHERE entity = 'genre')
    SELECT * FROM {{all_documents}}
)
