SELECT row_number, 'P' || CASE WHEN row_number < 100000 THEN lpad(CAST(row_number AS VARCHAR), 5, '0')
                               ELSE CAST(row_number AS VARCHAR) END AS patient_id, clinical_note
FROM (SELECT row_number() OVER (ORDER BY note_id) AS row_number, coalesce(clinical_note, '') AS clinical_note
      FROM clinical_notes) n
