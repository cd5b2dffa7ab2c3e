SELECT entity, id, updated_at FROM {{entity_rows}} WHERE updated_at > TIMESTAMPTZ '2024-12-01 00:00:00+00'
