-- The flagship registry as the text a CSV reader gets back.
SELECT patient_id, strftime(birth_date, '%Y-%m-%d') AS birth_date, CAST(age AS VARCHAR) AS age, gender, race, ethnicity,
       state, zip, CAST(encounters_last_12m AS VARCHAR) AS encounters_last_12m,
       strftime(last_encounter_date, '%Y-%m-%d') AS last_encounter_date, CAST(total_cost AS VARCHAR) AS total_cost,
       CAST(on_beta_blocker AS VARCHAR) AS on_beta_blocker, CAST(on_ace_arb AS VARCHAR) AS on_ace_arb,
       CAST(on_full_gdmt AS VARCHAR) AS on_full_gdmt, CAST(missing_beta_blocker AS VARCHAR) AS missing_beta_blocker,
       CAST(missing_ace_arb AS VARCHAR) AS missing_ace_arb, CAST(has_care_gap AS VARCHAR) AS has_care_gap, gap_reason,
       strftime(gap_identified_at, '%Y-%m-%dT%H:%M:%SZ') AS gap_identified_at
FROM {{gap_registry}} g
