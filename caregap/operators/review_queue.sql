WITH p AS (SELECT * FROM {{parse_abstractions}} x),
j AS (SELECT p.*, n.clinical_note FROM p LEFT JOIN clinical_notes n ON n.note_id = p.note_id),
k AS (
    SELECT *, CASE WHEN confidence_score >= 0.9 THEN 'clear' WHEN confidence_score >= 0.6 THEN 'inferred'
                   ELSE 'review' END AS band,
           (evidence_quote IS NULL OR TRIM(evidence_quote) = '') AS quote_missing
    FROM j
)
SELECT reply_id, note_id, patient_id, confidence_score, band, quote_missing,
       NOT quote_missing AND NOT coalesce(contains(clinical_note, evidence_quote), false) AS quote_not_in_note,
       band = 'review' OR quote_missing OR (NOT quote_missing AND NOT coalesce(contains(clinical_note, evidence_quote), false))
           AS needs_review
FROM k
