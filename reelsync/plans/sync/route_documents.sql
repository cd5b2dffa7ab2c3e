WITH changed AS {{changed_since}}
SELECT * FROM {{json_documents}} SEMI JOIN {{outdated_documents}} USING (index_name, id)
