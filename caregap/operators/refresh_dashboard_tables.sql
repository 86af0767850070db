SELECT * FROM {{runner_registry}} r
