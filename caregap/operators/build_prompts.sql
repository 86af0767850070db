SELECT note_id, coalesce(patient_id, '') AS patient_id,
       'Patient ID: ' || coalesce(patient_id, '') || chr(10) || 'Condition: heart_failure' || chr(10)
       || 'Quality Measure: HF_GDMT_GAP' || chr(10) || chr(10) || 'Clinical Note:' || chr(10)
       || coalesce(clinical_note, '') AS prompt
FROM clinical_notes
