-- The write that each stored document comes from.
SELECT * FROM index_write QUALIFY row_number() OVER (PARTITION BY index_name, doc_id ORDER BY write_id DESC) = 1
