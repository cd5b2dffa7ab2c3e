WITH bodies AS (FROM index_write) SELECT * FROM {{parsed_bodies}}
