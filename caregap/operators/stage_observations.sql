WITH o AS (
    SELECT NA("date") AS d, NA(patient) AS patient, NA(encounter) AS encounter, NA(code) AS code,
           NA(description) AS description, NA("value") AS v, NA(units) AS units, NA("type") AS otype
    FROM observations
)
SELECT patient AS patient_id, encounter AS encounter_id, DATE(d) AS observation_date,
       upper(TRIM(code)) AS loinc_code, lower(TRIM(description)) AS observation_name, v AS observation_value_raw,
       CASE WHEN regexp_full_match(TRIM(v), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(TRIM(v) AS DECIMAL(10,4)) END
           AS observation_value_numeric,
       lower(TRIM(units)) AS units, lower(TRIM(otype)) AS observation_type
FROM o WHERE patient IS NOT NULL AND code IS NOT NULL
