SELECT index_name, id, j.document,
       CASE index_name WHEN 'filmwork' THEN 13 WHEN 'person' THEN 5 ELSE 3 END AS field_count,
       coalesce(title, full_name, name) AS label,
       coalesce(len(genres) + len(actors) + len(writers) + len(directors), len(film_ids), 0) AS link_count
FROM {{all_documents}} JOIN {{json_documents}} j USING (index_name, id)
