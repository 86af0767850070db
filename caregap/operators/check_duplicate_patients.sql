SELECT patient_id, count(*) AS occurrence_count FROM {{stage_patients}} p GROUP BY patient_id HAVING count(*) > 1
