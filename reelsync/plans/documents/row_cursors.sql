SELECT entity, id, strftime(make_timestamp(epoch_us(updated_at)), '%Y-%m-%d %H:%M:%S.%f') AS cursor_text,
       updated_at AS read_back
FROM {{entity_rows}}
