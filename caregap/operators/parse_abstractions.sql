WITH r AS (SELECT *, TRIM(reply_text) AS t0 FROM model_replies),
u AS (SELECT *, regexp_replace(coalesce(split_part(t0, '```', 2), ''), '^json', '') AS fenced FROM r),
w AS (SELECT *, CASE WHEN starts_with(t0, '```') THEN TRIM(fenced) ELSE t0 END AS body FROM u),
objs AS (
    SELECT *, CASE WHEN json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT'
                   THEN CAST(body AS JSON) END AS j
    FROM w
), f AS (SELECT * FROM {{_abstraction_fields}} x)
SELECT reply_id, note_id, patient_id, condition, measure_name,
       CASE WHEN reply_text IS NULL THEN 'api_error' WHEN j IS NOT NULL THEN 'ok' ELSE 'parse_error' END AS parse_status,
       f_dx AS has_qualifying_diagnosis, f_codes AS qualifying_icd10_codes_found,
       f_active AS active_medications_mentioned, f_stopped AS medications_explicitly_discontinued,
       f_lab_codes AS lab_loinc_codes, f_lab_values AS lab_values, f_lab_units AS lab_units, f_lab_dates AS lab_dates,
       f_gap AS has_care_gap,
       CASE WHEN reply_text IS NULL THEN 'API error' WHEN j IS NULL THEN 'Parse error — model returned non-JSON'
            ELSE f_reason END AS gap_reason,
       CASE WHEN j IS NULL THEN 0.0 ELSE f_conf END AS confidence_score,
       CASE WHEN j IS NULL THEN '' ELSE f_quote END AS evidence_quote,
       CASE WHEN reply_text IS NULL THEN 'Error: ' || error WHEN j IS NULL THEN 'JSON parse error' ELSE f_notes END
           AS abstractor_notes,
       CASE WHEN reply_text IS NOT NULL AND j IS NULL THEN 'JSON parse error' ELSE error END AS error
FROM f
