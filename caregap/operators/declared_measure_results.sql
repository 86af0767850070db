WITH codes AS (SELECT * FROM {{_spec_codes}} s),
dx AS (
    SELECT DISTINCT codes.measure_name, c.patient_id
    FROM {{stage_conditions}} c JOIN codes ON codes.kind = 'diagnosis' AND c.icd10_code = codes.code WHERE c.is_active
), den AS (
    SELECT dx.* FROM dx JOIN measure_specs ms USING (measure_name)
    WHERE NOT coalesce(ms.encounter_required, false) OR ms.min_encounters <= (
        SELECT count(*) FROM {{stage_encounters}} e WHERE e.patient_id = dx.patient_id
          AND e.encounter_date BETWEEN DATE '2026-07-01' - CAST(ms.lookback_days AS INTEGER) AND DATE '2026-07-01')
), tr AS (
    SELECT DISTINCT codes.measure_name, m.patient_id
    FROM {{stage_medications}} m JOIN codes ON codes.kind = 'medication' AND m.rxnorm_code = codes.code
    JOIN measure_specs ms ON ms.measure_name = codes.measure_name WHERE m.days_since_start <= ms.lookback_days
), r AS (
    SELECT codes.measure_name, o.patient_id, codes.code, codes.class_name,
           CASE WHEN codes.direction = 'less_than' THEN o.observation_value_numeric >= codes.threshold
                ELSE o.observation_value_numeric <= codes.threshold END AS fails,
           rank() OVER (PARTITION BY codes.measure_name, o.patient_id, codes.class_name, codes.code
                        ORDER BY o.observation_date DESC) AS place
    FROM {{stage_observations}} o JOIN codes ON codes.kind = 'lab' AND o.loinc_code = codes.code
    JOIN measure_specs ms ON ms.measure_name = codes.measure_name
    WHERE o.observation_value_numeric IS NOT NULL AND o.observation_date >= DATE '2026-07-01' - CAST(ms.lookback_days AS INTEGER)
), lab AS (
    SELECT measure_name, patient_id, count(DISTINCT (class_name, code)) AS measured, bool_or(fails) AS fails
    FROM r WHERE place = 1 GROUP BY measure_name, patient_id
), f AS (
    SELECT den.measure_name, den.patient_id, tr.patient_id IS NOT NULL AS on_therapy,
           CASE WHEN coalesce(len(ms.lab_targets), 0) = 0 THEN 'not_required' WHEN lab.fails THEN 'uncontrolled'
                WHEN coalesce(lab.measured, 0) < len(ms.lab_targets) THEN 'not_measured' ELSE 'controlled' END AS lab_status
    FROM den JOIN measure_specs ms USING (measure_name)
    LEFT JOIN tr ON tr.measure_name = den.measure_name AND tr.patient_id = den.patient_id
    LEFT JOIN lab ON lab.measure_name = den.measure_name AND lab.patient_id = den.patient_id
)
SELECT *, on_therapy AND lab_status IN ('controlled', 'not_required') AS in_numerator,
       NOT on_therapy OR lab_status = 'uncontrolled' AS has_gap
FROM f
