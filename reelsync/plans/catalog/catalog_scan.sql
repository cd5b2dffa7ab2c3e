SELECT DISTINCT table_name, row_count FROM {{catalog_profile}}
