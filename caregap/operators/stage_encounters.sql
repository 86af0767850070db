WITH e AS (
    SELECT NA(id) AS id, NA("start") AS s, NA("stop") AS st, NA(patient) AS patient, NA(payer) AS payer,
           NA(encounterclass) AS cls, NA(description) AS description, NA(base_encounter_cost) AS base_cost,
           NA(total_claim_cost) AS claim_cost, NA(payer_coverage) AS coverage, NA(reasoncode) AS reasoncode,
           NA(reasondescription) AS reasondescription
    FROM encounters
), t AS (
    SELECT *,
        CASE WHEN regexp_full_match(TRIM(s), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
             THEN try_strptime(TRIM(s), '%Y-%m-%dT%H:%M:%SZ') END AS start_ts,
        CASE WHEN regexp_full_match(TRIM(st), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
             THEN try_strptime(TRIM(st), '%Y-%m-%dT%H:%M:%SZ') END AS end_ts
    FROM e WHERE id IS NOT NULL AND patient IS NOT NULL
)
SELECT id AS encounter_id, patient AS patient_id, start_ts AS encounter_start_ts, end_ts AS encounter_end_ts,
       CAST(start_ts AS DATE) AS encounter_date, lower(TRIM(cls)) AS encounter_class,
       lower(TRIM(description)) AS encounter_description, upper(TRIM(reasoncode)) AS reason_icd10_code,
       lower(TRIM(reasondescription)) AS reason_description, payer,
       CASE WHEN regexp_full_match(TRIM(base_cost), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(TRIM(base_cost) AS DECIMAL(18,2)) END AS base_encounter_cost,
       CASE WHEN regexp_full_match(TRIM(claim_cost), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(TRIM(claim_cost) AS DECIMAL(18,2)) END AS total_claim_cost,
       CASE WHEN regexp_full_match(TRIM(coverage), '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(TRIM(coverage) AS DECIMAL(18,2)) END AS payer_coverage
FROM t
