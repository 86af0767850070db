WITH m AS (
    SELECT NA("start") AS s, NA("stop") AS e, NA(patient) AS patient, NA(encounter) AS encounter,
           NA(code) AS code, NA(description) AS description
    FROM medications
)
SELECT patient AS patient_id, encounter AS encounter_id, DATE(s) AS med_start_date, DATE(e) AS med_end_date,
       upper(TRIM(code)) AS rxnorm_code, lower(TRIM(description)) AS medication_name,
       (DATE(e) IS NULL OR DATE(e) > DATE '2026-07-01') AS is_active,
       CAST(DATE '2026-07-01' - DATE(s) AS INTEGER) AS days_since_start
FROM m WHERE patient IS NOT NULL AND code IS NOT NULL
