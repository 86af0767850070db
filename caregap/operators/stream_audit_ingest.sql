SELECT * FROM {{_first_audit_events}} e WHERE audit_id IS NOT NULL
