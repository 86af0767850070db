WITH dx AS (
    SELECT DISTINCT patient_id FROM {{lenient_conditions}} c
    WHERE is_active AND icd10_code IN ('I500', 'I501', 'I509', 'I5020', 'I5030')
), m AS (
    SELECT patient_id,
           bool_or(rxnorm_code IN ('866511', '854901', '200031')) AS bb,
           bool_or(rxnorm_code IN ('29046', '214354', '18867', '49276')) AS ace
    FROM {{lenient_medications}} lm WHERE days_since_start <= 365 GROUP BY patient_id
), f AS (
    SELECT dx.patient_id, p.full_name, p.gender, p.race, p.ethnicity, p.age, p.state, p.zip,
           coalesce(m.bb, false) AS on_bb, coalesce(m.ace, false) AS on_ace, s.patient_id IS NOT NULL AS seen
    FROM dx
    LEFT JOIN {{lenient_patients}} p ON p.patient_id = dx.patient_id
    LEFT JOIN m ON m.patient_id = dx.patient_id
    LEFT JOIN {{recently_seen_patients}} s ON s.patient_id = dx.patient_id
)
SELECT patient_id, full_name, gender, race, ethnicity, age, state, zip, on_bb AS on_beta_blocker,
       on_ace AS on_ace_arb, seen AS has_qualifying_encounter, NOT (on_bb AND on_ace) AS has_care_gap,
       CASE WHEN NOT on_bb AND NOT on_ace THEN 'Missing both beta-blocker and ACE/ARB'
            WHEN NOT on_bb THEN 'Missing beta-blocker therapy'
            WHEN NOT on_ace THEN 'Missing ACE inhibitor or ARB therapy'
            ELSE 'Receiving full GDMT' END AS gap_reason,
       'HF_GDMT_GAP' AS quality_measure, 'heart_failure' AS condition,
       TIMESTAMP '2026-07-01 06:00:00' AS gap_identified_at
FROM f ORDER BY has_care_gap DESC, patient_id
