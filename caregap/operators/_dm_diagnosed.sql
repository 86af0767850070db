SELECT DISTINCT patient_id FROM {{stage_conditions}} c
WHERE is_active AND icd10_code IN (
    SELECT code FROM {{_spec_codes}} s WHERE measure_name = 'DM_CONTROL_GAP' AND kind = 'diagnosis')
