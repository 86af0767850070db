-- Latest staged row per known (patient, code): start date NULL first then latest, encounter id greater
-- (NULL first), end date later (NULL first), then greater raw code and description.
WITH c AS (
    SELECT * FROM {{stage_conditions}} sc
    WHERE patient_id IN (SELECT patient_id FROM {{stage_patients}} sp)
), r AS (
    SELECT *, count(*) OVER (PARTITION BY patient_id) AS total_conditions_count,
           row_number() OVER (PARTITION BY patient_id, icd10_code ORDER BY condition_start_date DESC NULLS FIRST,
               encounter_id DESC NULLS FIRST, condition_end_date DESC NULLS FIRST, icd10_code_raw DESC,
               condition_description DESC NULLS FIRST) AS rn
    FROM c
)
SELECT patient_id, encounter_id, condition_start_date, condition_end_date, icd10_code_raw, icd10_code,
       condition_description, is_active, CAST(DATE '2026-07-01' - condition_start_date AS INTEGER) AS days_since_diagnosis,
       CAST(total_conditions_count AS BIGINT) AS total_conditions_count, 1 AS condition_recency_rank
FROM r WHERE rn = 1
