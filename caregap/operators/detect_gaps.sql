WITH dx AS (
    SELECT DISTINCT patient_id FROM {{stage_conditions}} c
    WHERE is_active AND icd10_code IN ('I500', 'I501', 'I509', 'I5020', 'I5030')
), t AS (
    SELECT DISTINCT patient_id FROM {{medication_recency}} m
    WHERE rxnorm_code IN ('866511', '854901', '200031', '29046', '214354', '18867') AND days_since_start <= 365
)
SELECT dx.patient_id, t.patient_id IS NOT NULL AS is_treated, t.patient_id IS NULL AS has_gap,
       TIMESTAMP '2026-07-01 06:00:00' AS identified_at
FROM dx LEFT JOIN t ON t.patient_id = dx.patient_id
