SELECT * FROM {{film_documents}} WHERE id IN (SELECT doc_id FROM index_write WHERE index_name = 'filmwork')
