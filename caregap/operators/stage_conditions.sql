WITH c AS (
    SELECT NA("start") AS s, NA("stop") AS e, NA(patient) AS patient, NA(encounter) AS encounter,
           NA(code) AS code, NA(description) AS description
    FROM conditions
)
SELECT patient AS patient_id, encounter AS encounter_id, DATE(s) AS condition_start_date,
       DATE(e) AS condition_end_date, upper(TRIM(code)) AS icd10_code_raw,
       replace(upper(TRIM(code)), '.', '') AS icd10_code, description AS condition_description,
       (DATE(e) IS NULL OR DATE(e) > DATE '2026-07-01') AS is_active
FROM c WHERE patient IS NOT NULL AND code IS NOT NULL
