SELECT index_name, doc_id, max(write_id) AS write_id, arg_max(sent_at, write_id) AS sent_at, count(*) AS writes
FROM index_write w ANTI JOIN {{entity_rows}} e ON e.entity = w.index_name AND e.id = w.doc_id
WHERE index_name IN ('filmwork', 'person', 'genre')
GROUP BY index_name, doc_id
