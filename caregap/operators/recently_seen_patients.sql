SELECT DISTINCT patient_id FROM {{lenient_encounters}} e
WHERE patient_id IS NOT NULL AND encounter_date IS NOT NULL AND DATE '2026-07-01' - encounter_date <= 365
