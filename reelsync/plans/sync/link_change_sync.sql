WITH entries AS (
    SELECT * FROM catalog_journal
    WHERE table_name IN ('film_actor', 'film_writer', 'film_director', 'film_genre', 'person_role')
      AND action IN ('add', 'remove') AND right_id IS NOT NULL
),
new_links AS MATERIALIZED (
    SELECT table_name, left_id, right_id FROM {{link_rows}} ANTI JOIN entries USING (table_name, left_id, right_id)
    UNION ALL
    SELECT table_name, left_id, right_id FROM entries GROUP BY ALL HAVING arg_max(action, entry_id) = 'add'
),
touched AS (
    SELECT if(table_name = 'person_role', 'person', 'filmwork') AS index_name, left_id AS id FROM entries
    UNION SELECT 'person', right_id FROM entries WHERE table_name NOT IN ('film_genre', 'person_role')
)
SELECT * EXCLUDE (name), (SELECT max(entry_id) FROM entries) AS saved_entry_id
FROM {{relinked_documents}} SEMI JOIN touched USING (index_name, id)
