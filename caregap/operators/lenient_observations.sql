WITH o AS (
    SELECT NA("date") AS d, NA(patient) AS patient, NA(encounter) AS encounter, NA(code) AS code,
           NA(description) AS description, NA("value") AS v, NA(units) AS units
    FROM observations
)
SELECT patient AS patient_id, encounter AS encounter_id, code AS loinc_code, description AS observation_name,
       CASE WHEN regexp_full_match(TRIM(v), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRIM(v) AS DECIMAL(10,2)) END
           AS numeric_value,
       units, DATE(d) AS observation_date
FROM o WHERE code IS NOT NULL
