SELECT 'raw' AS kind, 'patients' AS name, count(*) AS row_count FROM patients
UNION ALL
SELECT 'raw' AS kind, 'encounters' AS name, count(*) AS row_count FROM encounters
UNION ALL
SELECT 'raw' AS kind, 'conditions' AS name, count(*) AS row_count FROM conditions
UNION ALL
SELECT 'raw' AS kind, 'medications' AS name, count(*) AS row_count FROM medications
UNION ALL
SELECT 'raw' AS kind, 'observations' AS name, count(*) AS row_count FROM observations
UNION ALL
SELECT 'mart', 'patient_cohort', count(*) FROM {{patient_cohort}} m
UNION ALL
SELECT 'mart', 'gap_registry', count(*) FROM {{gap_registry}} m
UNION ALL
SELECT 'mart', 'quality_summary', count(*) FROM {{quality_summary}} m
UNION ALL
SELECT 'mart', 'all_measures_registry', count(*) FROM {{all_measures_registry}} m
UNION ALL
SELECT 'mart', 'measure_rates', count(*) FROM {{measure_rates}} m
UNION ALL
SELECT 'export', 'audit_csv', count(*) FROM {{flatten_audit}} a
UNION ALL
SELECT 'test', test_name, violations FROM {{run_quality_checks}} t
