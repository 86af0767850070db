SELECT DISTINCT patient_id FROM {{stage_medications}} m
WHERE days_since_start <= 365 AND rxnorm_code IN (
    SELECT code FROM {{_spec_codes}} s WHERE measure_name = 'HF_GDMT_GAP' AND kind = 'medication')
