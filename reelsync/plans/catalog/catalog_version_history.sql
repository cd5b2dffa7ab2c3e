WITH changes AS (
    SELECT DISTINCT *,
           json_array(title, description, rating, type, first_name, last_name, birth_day)::VARCHAR AS content
    FROM catalog_change
),
starts AS (
    SELECT *, row_number() OVER in_order AS place, count(*) OVER (PARTITION BY entity, id) AS total
    FROM changes
    WINDOW in_order AS (PARTITION BY entity, id ORDER BY change_id)
    QUALIFY content IS DISTINCT FROM lag(content) OVER in_order
)
SELECT entity, id, row_number() OVER in_order AS version, change_id, committed_at AS valid_from,
       lead(committed_at) OVER in_order AS valid_to, coalesce(lead(place) OVER in_order, total + 1) - place AS changes,
       title, description, rating, type, first_name, last_name, birth_day
FROM starts
WINDOW in_order AS (PARTITION BY entity, id ORDER BY change_id)
