SELECT patient_id, gender, race, age, state, zip, is_treated, has_gap, condition, quality_measure, gap_reason,
       identified_at
FROM {{_config_registry}} r WHERE quality_measure = 'DM_CONTROL_GAP'
ORDER BY has_gap DESC, patient_id
