-- The flagship registry at the first day of each month from 2025-07-01 to 2026-07-01, evaluated per date.
WITH dates AS (
    SELECT CAST(unnest(generate_series(TIMESTAMP '2025-07-01', TIMESTAMP '2026-07-01', INTERVAL 1 MONTH)) AS DATE)
        AS as_of_date
), p AS (SELECT * FROM {{stage_patients}} sp),
hf AS (
    SELECT DISTINCT d.as_of_date, lc.patient_id
    FROM {{patient_conditions}} lc, dates d
    WHERE lc.icd10_code IN ('I500', 'I501', 'I509', 'I5020', 'I5030')
      AND (lc.condition_end_date IS NULL OR lc.condition_end_date > d.as_of_date)
), enc AS (SELECT * FROM {{stage_encounters}} se WHERE patient_id IN (SELECT patient_id FROM p)),
recent AS (
    SELECT d.as_of_date, e.patient_id, count(*) AS n12
    FROM enc e, dates d WHERE e.encounter_date >= d.as_of_date - INTERVAL 1 YEAR
    GROUP BY d.as_of_date, e.patient_id
), totals AS (
    SELECT patient_id, max(encounter_date) AS last_encounter_date, CAST(sum(total_claim_cost) AS DECIMAL(28,2)) AS total_cost
    FROM enc GROUP BY patient_id
), meds AS (
    SELECT d.as_of_date, m.patient_id,
           bool_or(m.rxnorm_code IN ('866511', '854901', '200031')) AS bb,
           bool_or(m.rxnorm_code IN ('29046', '214354', '18867', '49276')) AS ace
    FROM {{stage_medications}} m, dates d
    WHERE m.med_start_date IS NOT NULL AND d.as_of_date - m.med_start_date <= 365
    GROUP BY d.as_of_date, m.patient_id
), f AS (
    SELECT hf.as_of_date, p.*, r.n12, t.last_encounter_date, t.total_cost,
           coalesce(m.bb, false) AS on_bb, coalesce(m.ace, false) AS on_ace
    FROM hf JOIN p ON p.patient_id = hf.patient_id
    JOIN recent r ON r.patient_id = hf.patient_id AND r.as_of_date = hf.as_of_date
    LEFT JOIN totals t ON t.patient_id = hf.patient_id
    LEFT JOIN meds m ON m.patient_id = hf.patient_id AND m.as_of_date = hf.as_of_date
)
SELECT as_of_date, patient_id, birth_date, CAST(year(as_of_date) - year(birth_date) AS INTEGER) AS age, gender, race,
       ethnicity, state, zip, n12 AS encounters_last_12m, last_encounter_date, total_cost, on_bb AS on_beta_blocker,
       on_ace AS on_ace_arb, on_bb AND on_ace AS on_full_gdmt, NOT on_bb AS missing_beta_blocker,
       NOT on_ace AS missing_ace_arb, NOT (on_bb AND on_ace) AS has_care_gap,
       CASE WHEN NOT on_bb AND NOT on_ace THEN 'Missing both beta-blocker and ACE/ARB'
            WHEN NOT on_bb THEN 'Missing beta-blocker'
            WHEN NOT on_ace THEN 'Missing ACE inhibitor or ARB'
            ELSE 'On complete GDMT' END AS gap_reason,
       TIMESTAMP '2026-07-01 06:00:00' AS gap_identified_at
FROM f
