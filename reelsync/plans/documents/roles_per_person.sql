SELECT id, roles FROM {{person_assembly}}
