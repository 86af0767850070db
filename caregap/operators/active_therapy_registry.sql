WITH codes AS (SELECT * FROM {{_spec_codes}} s WHERE measure_name = 'HF_GDMT_GAP'),
dx AS (
    SELECT DISTINCT patient_id FROM {{stage_conditions}} c
    WHERE is_active AND icd10_code IN (SELECT code FROM codes WHERE kind = 'diagnosis')
), a AS (
    SELECT DISTINCT patient_id FROM {{stage_medications}} m
    WHERE is_active AND days_since_start <= 365 AND rxnorm_code IN (SELECT code FROM codes WHERE kind = 'medication')
)
SELECT dx.patient_id, p.gender, p.race, p.birth_date, p.age, true AS has_hf_diagnosis,
       a.patient_id IS NOT NULL AS is_receiving_gdmt, a.patient_id IS NULL AS has_care_gap,
       TIMESTAMP '2026-07-01 06:00:00' AS gap_identified_at
FROM dx LEFT JOIN a ON a.patient_id = dx.patient_id LEFT JOIN {{stage_patients}} p ON p.patient_id = dx.patient_id
