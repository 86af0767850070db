WITH m AS (
    SELECT * FROM {{stage_medications}} sm
    WHERE patient_id IN (SELECT patient_id FROM {{stage_patients}} sp)
)
SELECT patient_id, encounter_id, med_start_date, med_end_date, rxnorm_code, medication_name, is_active,
       days_since_start,
       coalesce(days_since_start <= 365, false) AS within_12_months,
       coalesce(days_since_start <= 180, false) AS within_6_months,
       coalesce(days_since_start <= 90, false) AS within_90_days,
       CAST(row_number() OVER (PARTITION BY patient_id, rxnorm_code ORDER BY med_start_date DESC NULLS FIRST,
           med_end_date DESC NULLS FIRST, encounter_id ASC NULLS FIRST, medication_name ASC NULLS FIRST,
           is_active, days_since_start) AS INTEGER) AS med_recency_rank
FROM m
