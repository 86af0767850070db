SELECT patient_id, condition, has_care_gap, confidence_score, evidence_quote, abstracted_at FROM {{flatten_audit}} f
