SELECT * FROM {{film_flat_extract}} WHERE updated_at > TIMESTAMPTZ '2024-12-01 00:00:00+00'
