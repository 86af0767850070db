-- Lab-aware config registries of every measure: (quality_measure, patient_id) rows.
WITH codes AS (SELECT * FROM {{_spec_codes}} s),
dx AS (
    SELECT DISTINCT codes.measure_name, c.patient_id
    FROM {{stage_conditions}} c JOIN codes ON codes.kind = 'diagnosis' AND c.icd10_code = codes.code
    WHERE c.is_active
), tr AS (
    SELECT DISTINCT codes.measure_name, m.patient_id
    FROM {{stage_medications}} m
    JOIN codes ON codes.kind = 'medication' AND m.rxnorm_code = codes.code
    JOIN measure_specs ms ON ms.measure_name = codes.measure_name
    WHERE m.days_since_start <= ms.lookback_days
), lab AS (
    SELECT DISTINCT codes.measure_name, o.patient_id
    FROM {{stage_observations}} o
    JOIN codes ON codes.kind = 'lab' AND o.loinc_code = codes.code
    JOIN measure_specs ms ON ms.measure_name = codes.measure_name
    WHERE o.observation_date >= DATE '2026-07-01' - CAST(ms.lookback_days AS INTEGER)
      AND CASE WHEN codes.direction = 'less_than' THEN o.observation_value_numeric >= codes.threshold
               ELSE o.observation_value_numeric <= codes.threshold END
), f AS (
    SELECT dx.measure_name, dx.patient_id, tr.patient_id IS NOT NULL AS treated,
           lab.patient_id IS NOT NULL AS lab_gap
    FROM dx
    LEFT JOIN tr ON tr.measure_name = dx.measure_name AND tr.patient_id = dx.patient_id
    LEFT JOIN lab ON lab.measure_name = dx.measure_name AND lab.patient_id = dx.patient_id
)
SELECT f.measure_name AS quality_measure, f.patient_id, ms.condition_name AS condition, p.gender, p.race, p.age,
       p.state, p.zip, f.treated AS is_treated, (NOT f.treated OR f.lab_gap) AS has_gap,
       CASE WHEN NOT f.treated AND f.lab_gap THEN 'Missing medication + out-of-range lab value'
            WHEN f.lab_gap THEN 'Out-of-range lab value'
            WHEN NOT f.treated THEN 'Not on guideline-directed therapy'
            ELSE 'Receiving appropriate therapy' END AS gap_reason,
       TIMESTAMP '2026-07-01 06:00:00' AS identified_at
FROM f
JOIN measure_specs ms ON ms.measure_name = f.measure_name
LEFT JOIN {{stage_patients}} p ON p.patient_id = f.patient_id
