WITH m AS (
    SELECT NA("start") AS s, NA("stop") AS e, NA(patient) AS patient, NA(encounter) AS encounter,
           NA(code) AS code, NA(description) AS description
    FROM medications
)
SELECT patient AS patient_id, encounter AS encounter_id, code AS rxnorm_code, description AS medication_name,
       DATE(s) AS start_date, DATE(e) AS stop_date, e IS NULL AS is_active,
       CAST(DATE '2026-07-01' - DATE(s) AS INTEGER) AS days_since_start
FROM m WHERE code IS NOT NULL
