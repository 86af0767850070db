-- Runner registry with the default dashboard filters: every row with a known age.
SELECT * FROM {{runner_registry}} r WHERE age IS NOT NULL
