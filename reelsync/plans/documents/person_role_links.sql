SELECT id AS person_id, unnest(if(len(roles) = 0, [NULL], roles)) AS role FROM {{person_assembly}}
