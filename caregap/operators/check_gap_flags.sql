SELECT patient_id, has_care_gap, missing_beta_blocker, missing_ace_arb, gap_reason FROM {{gap_registry}} g
WHERE (has_care_gap AND NOT missing_beta_blocker AND NOT missing_ace_arb)
   OR (NOT has_care_gap AND (missing_beta_blocker OR missing_ace_arb))
