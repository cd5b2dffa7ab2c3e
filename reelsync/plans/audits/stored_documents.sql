-- The usable stored documents.
WITH bodies AS {{last_writes}}
SELECT index_name, doc_id, document FROM {{parsed_bodies}} WHERE document IS NOT NULL
