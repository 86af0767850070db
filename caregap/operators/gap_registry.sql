-- Heart-failure cohort patients with a visit since 2025-07-01, flagged per therapy class.
WITH c AS (SELECT * FROM {{patient_cohort}} pc WHERE has_qualifying_encounter),
m AS (
    SELECT patient_id,
           bool_or(rxnorm_code IN ('866511', '854901', '200031')) AS bb,
           bool_or(rxnorm_code IN ('29046', '214354', '18867', '49276')) AS ace
    FROM {{medication_recency}} mr WHERE within_12_months GROUP BY patient_id
), f AS (
    SELECT c.*, coalesce(m.bb, false) AS on_bb, coalesce(m.ace, false) AS on_ace
    FROM c LEFT JOIN m ON m.patient_id = c.patient_id
)
SELECT patient_id, birth_date, age, gender, race, ethnicity, state, zip, encounters_last_12m, last_encounter_date,
       total_cost, on_bb AS on_beta_blocker, on_ace AS on_ace_arb, on_bb AND on_ace AS on_full_gdmt,
       NOT on_bb AS missing_beta_blocker, NOT on_ace AS missing_ace_arb, NOT (on_bb AND on_ace) AS has_care_gap,
       CASE WHEN NOT on_bb AND NOT on_ace THEN 'Missing both beta-blocker and ACE/ARB'
            WHEN NOT on_bb THEN 'Missing beta-blocker'
            WHEN NOT on_ace THEN 'Missing ACE inhibitor or ARB'
            ELSE 'On complete GDMT' END AS gap_reason,
       TIMESTAMP '2026-07-01 06:00:00' AS gap_identified_at
FROM f
