SELECT entity AS index_name, id FROM {{entity_rows}}
