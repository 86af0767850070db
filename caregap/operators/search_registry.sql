SELECT patient_id, age, gender, race, state, on_beta_blocker, on_ace_arb, has_care_gap, gap_reason
FROM {{runner_registry}} r
