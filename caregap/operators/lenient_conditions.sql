WITH c AS (
    SELECT NA("start") AS s, NA("stop") AS e, NA(patient) AS patient, NA(encounter) AS encounter,
           NA(code) AS code, NA(description) AS description
    FROM conditions
)
SELECT patient AS patient_id, encounter AS encounter_id, upper(replace(TRIM(code), '.', '')) AS icd10_code,
       description AS condition_name, DATE(s) AS onset_date, DATE(e) AS resolved_date, e IS NULL AS is_active,
       CAST(DATE '2026-07-01' - DATE(s) AS INTEGER) AS days_since_onset
FROM c WHERE code IS NOT NULL
