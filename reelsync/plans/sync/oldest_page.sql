SELECT * FROM {{changed_since}} QUALIFY row_number() OVER (PARTITION BY entity ORDER BY updated_at, id) <= 50
