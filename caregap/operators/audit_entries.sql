WITH p AS (SELECT * FROM {{parse_abstractions}} x)
SELECT p.reply_id, sha256('run-2026-07-01' || chr(31) || CAST(p.reply_id AS VARCHAR)) AS audit_id, p.patient_id,
       p.condition, p.measure_name, p.has_qualifying_diagnosis, p.qualifying_icd10_codes_found,
       p.active_medications_mentioned, p.medications_explicitly_discontinued, p.lab_loinc_codes, p.lab_values,
       p.lab_units, p.lab_dates, p.has_care_gap, p.gap_reason, p.confidence_score, p.evidence_quote,
       p.abstractor_notes, m.model_used, timezone('UTC', m.replied_at) AS abstracted_at,
       CAST(coalesce(length(n.clinical_note), 0) AS INTEGER) AS note_length_chars, p.error
FROM p
JOIN model_replies m ON m.reply_id = p.reply_id
LEFT JOIN clinical_notes n ON n.note_id = p.note_id
