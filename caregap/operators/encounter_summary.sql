WITH e AS (
    SELECT * FROM {{stage_encounters}} se
    WHERE patient_id IN (SELECT patient_id FROM {{stage_patients}} sp)
)
SELECT patient_id, count(*) AS total_encounters, min(encounter_date) AS first_encounter_date,
       max(encounter_date) AS last_encounter_date,
       CAST(DATE '2026-07-01' - max(encounter_date) AS INTEGER) AS days_since_last_encounter,
       count(*) FILTER (WHERE encounter_class = 'outpatient') AS outpatient_count,
       count(*) FILTER (WHERE encounter_class = 'inpatient') AS inpatient_count,
       count(*) FILTER (WHERE encounter_class = 'emergency') AS ed_count,
       count(*) FILTER (WHERE encounter_date >= DATE '2025-07-01') AS encounters_last_12m,
       count(*) FILTER (WHERE encounter_date >= DATE '2025-07-01') >= 1 AS has_qualifying_encounter,
       CAST(sum(total_claim_cost) AS DECIMAL(28,2)) AS total_cost
FROM e GROUP BY patient_id
