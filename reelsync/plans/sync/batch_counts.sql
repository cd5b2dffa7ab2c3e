WITH changed AS {{changed_since}},
written AS (SELECT * FROM {{document_ids}} SEMI JOIN {{outdated_documents}} USING (index_name, id))
SELECT index_name, count(c.id) AS found, count(w.id) - count(c.id) AS cascaded, count(w.id) AS loaded, 0 AS rejected
FROM (VALUES ('filmwork'), ('person'), ('genre')) feeds (index_name)
LEFT JOIN written w USING (index_name)
LEFT JOIN changed c ON c.entity = w.index_name AND c.id = w.id
GROUP BY index_name
