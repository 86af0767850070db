SELECT * FROM {{flatten_audit}} f
