-- Every audit event, read back from the log it was appended to.
SELECT audit_id, patient_id, condition, measure_name, has_qualifying_diagnosis, qualifying_icd10_codes_found,
       active_medications_mentioned, medications_explicitly_discontinued, lab_loinc_codes, lab_values, lab_units,
       lab_dates, has_care_gap, gap_reason, confidence_score, evidence_quote, abstractor_notes, model_used,
       abstracted_at, note_length_chars, error
FROM {{audit_entries}} a
