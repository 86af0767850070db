SELECT patient_id, icd10_code, condition_description FROM {{stage_conditions}} c
WHERE icd10_code IS NOT NULL AND NOT regexp_full_match(icd10_code, '[A-Z][0-9]{2}[0-9A-Z]{0,4}')
