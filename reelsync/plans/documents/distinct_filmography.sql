SELECT id, film_ids FROM {{person_documents}}
