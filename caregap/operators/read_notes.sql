SELECT row_number() OVER (ORDER BY note_id) AS row_number, coalesce(patient_id, '') AS patient_id,
       coalesce(clinical_note, '') AS clinical_note
FROM clinical_notes
