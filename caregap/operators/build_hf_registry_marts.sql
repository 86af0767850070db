SELECT * FROM {{gap_registry}} g
