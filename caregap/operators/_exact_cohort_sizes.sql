-- Exact distinct counts, which the approximate job must match within 5%.
WITH dx AS (
    SELECT DISTINCT codes.measure_name, c.patient_id
    FROM {{stage_conditions}} c JOIN {{_spec_codes}} codes ON codes.kind = 'diagnosis' AND c.icd10_code = codes.code
    WHERE c.is_active
)
SELECT dx.measure_name, p.state, CAST(count(DISTINCT dx.patient_id) AS DOUBLE) AS approx_patients
FROM dx LEFT JOIN {{stage_patients}} p ON p.patient_id = dx.patient_id
GROUP BY dx.measure_name, p.state
