SELECT 'stg_patients' AS object_name, 'view' AS kind, count(*) AS row_count FROM {{stage_patients}} a
UNION ALL SELECT 'stg_conditions', 'view', count(*) FROM {{stage_conditions}} b
UNION ALL SELECT 'stg_medications', 'view', count(*) FROM {{stage_medications}} c
UNION ALL SELECT 'stg_encounters', 'view', count(*) FROM {{stage_encounters}} d
UNION ALL SELECT 'stg_observations', 'view', count(*) FROM {{stage_observations}} e
UNION ALL SELECT 'int_patient_conditions', 'view', count(*) FROM {{patient_conditions}} f
UNION ALL SELECT 'int_active_medications', 'view', count(*) FROM {{medication_recency}} g
UNION ALL SELECT 'int_encounter_summary', 'view', count(*) FROM {{encounter_summary}} h
UNION ALL SELECT 'mart_patient_cohort', 'table', count(*) FROM {{patient_cohort}} i
UNION ALL SELECT 'mart_gap_registry', 'table', count(*) FROM {{gap_registry}} j
UNION ALL SELECT 'mart_quality_summary', 'table', count(*) FROM {{quality_summary}} k
