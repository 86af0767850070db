SELECT quality_measure, patient_id, condition, gender, race, age, state, zip, is_treated, has_gap, gap_reason,
       identified_at
FROM {{_config_registry}} r
