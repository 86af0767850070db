-- The lab-aware registry of every measure, evaluated date by date.
WITH codes AS (SELECT c.*, ms.lookback_days FROM {{_spec_codes}} c JOIN measure_specs ms USING (measure_name)),
d AS (SELECT CAST(d AS DATE) AS day FROM generate_series(TIMESTAMP '2025-07-01', TIMESTAMP '2026-07-01', INTERVAL 1 MONTH) g(d)),
dx AS (
    SELECT DISTINCT d.day, codes.measure_name, c.patient_id
    FROM {{stage_conditions}} c JOIN codes ON codes.kind = 'diagnosis' AND c.icd10_code = codes.code, d
    WHERE c.condition_end_date IS NULL OR c.condition_end_date > d.day
), tr AS (
    SELECT DISTINCT d.day, codes.measure_name, m.patient_id
    FROM {{stage_medications}} m JOIN codes ON codes.kind = 'medication' AND m.rxnorm_code = codes.code, d
    WHERE d.day - m.med_start_date <= codes.lookback_days
), lab AS (
    SELECT DISTINCT d.day, codes.measure_name, o.patient_id
    FROM {{stage_observations}} o JOIN codes ON codes.kind = 'lab' AND o.loinc_code = codes.code, d
    WHERE d.day - o.observation_date <= codes.lookback_days
      AND CASE WHEN codes.direction = 'less_than' THEN o.observation_value_numeric >= codes.threshold
               ELSE o.observation_value_numeric <= codes.threshold END
), g AS (
    SELECT dx.day, dx.measure_name, count(*) AS patients,
           count(*) FILTER (WHERE tr.patient_id IS NULL OR lab.patient_id IS NOT NULL) AS gaps
    FROM dx LEFT JOIN tr USING (day, measure_name, patient_id) LEFT JOIN lab USING (day, measure_name, patient_id)
    GROUP BY dx.day, dx.measure_name
)
SELECT ms.measure_name, d.day AS month, coalesce(g.patients, 0) AS patients, coalesce(g.gaps, 0) AS gaps,
       PCT(g.gaps, g.patients) AS gap_rate_pct
FROM measure_specs ms CROSS JOIN d LEFT JOIN g ON g.measure_name = ms.measure_name AND g.day = d.day
