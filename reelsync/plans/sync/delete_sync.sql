WITH deleted AS (
    SELECT DISTINCT table_name AS gone_table, left_id AS gone_id FROM catalog_journal WHERE action = 'delete'
),
marked AS MATERIALIZED (
    SELECT l.*, a.gone_id IS NOT NULL OR b.gone_id IS NOT NULL AS lost
    FROM {{link_rows}} l
    LEFT JOIN deleted a ON a.gone_table = left_table AND a.gone_id = left_id
    LEFT JOIN deleted b ON b.gone_table = right_table AND b.gone_id = right_id
),
new_links AS (SELECT * FROM marked WHERE NOT lost),
losers (own_table, own_id) AS (
    SELECT left_table, left_id FROM marked WHERE lost
    UNION SELECT right_table, right_id FROM marked WHERE lost AND right_table = 'person'
),
judged AS (
    SELECT d.*,
           CASE WHEN gone_id IS NOT NULL THEN 'removed' WHEN own_id IS NOT NULL THEN 'rebuilt' ELSE 'kept' END
               AS outcome
    FROM {{relinked_documents}} d
    LEFT JOIN deleted ON gone_table = replace(index_name, 'filmwork', 'film') AND gone_id = id
    LEFT JOIN losers ON own_table = replace(index_name, 'filmwork', 'film') AND own_id = id
)
SELECT * FROM judged WHERE outcome <> 'removed'
UNION ALL BY NAME
SELECT index_name, id, outcome FROM judged WHERE outcome = 'removed'
