SELECT entity, cursor_text AS next_cursor, id AS next_id
FROM {{changed_since}} JOIN {{row_cursors}} USING (entity, id)
QUALIFY row_number() OVER (PARTITION BY entity ORDER BY updated_at DESC, id DESC) = 1
