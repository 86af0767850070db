WITH l AS (SELECT log_file, line_no, TRIM(line) AS t FROM audit_lines),
o AS (
    SELECT log_file, line_no,
           CASE WHEN json_valid(t) AND json_type(CASE WHEN json_valid(t) THEN t END) = 'OBJECT' THEN CAST(t AS JSON) END AS v
    FROM l
), objs AS (
    SELECT log_file, line_no, v,
           CASE WHEN json_type(v, '$.abstraction_result') = 'OBJECT' THEN json_extract(v, '$.abstraction_result') END AS j,
           CASE WHEN json_type(v, '$.abstracted_at') = 'VARCHAR' THEN json_extract_string(v, '$.abstracted_at') END AS at_text
    FROM o WHERE v IS NOT NULL
), f AS (SELECT * FROM {{_abstraction_fields}} x)
SELECT log_file, line_no,
       CASE WHEN json_type(v, '$.audit_id') = 'VARCHAR' THEN json_extract_string(v, '$.audit_id') END AS audit_id,
       CASE WHEN json_type(v, '$.patient_id') = 'VARCHAR' THEN json_extract_string(v, '$.patient_id') END AS patient_id,
       CASE WHEN json_type(v, '$.condition') = 'VARCHAR' THEN json_extract_string(v, '$.condition') END AS condition,
       CASE WHEN json_type(v, '$.measure_name') = 'VARCHAR' THEN json_extract_string(v, '$.measure_name') END AS measure_name,
       f_dx AS has_qualifying_diagnosis, f_codes AS qualifying_icd10_codes_found,
       f_active AS active_medications_mentioned, f_stopped AS medications_explicitly_discontinued,
       f_lab_codes AS lab_loinc_codes, f_lab_values AS lab_values, f_lab_units AS lab_units, f_lab_dates AS lab_dates,
       f_gap AS has_care_gap, f_reason AS gap_reason, f_conf AS confidence_score, f_quote AS evidence_quote,
       f_notes AS abstractor_notes,
       CASE WHEN json_type(v, '$.model_used') = 'VARCHAR' THEN json_extract_string(v, '$.model_used') END AS model_used,
       CASE WHEN regexp_full_match(TRIM(at_text), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?Z')
            THEN coalesce(try_strptime(TRIM(at_text), '%Y-%m-%dT%H:%M:%S.%fZ'),
                          try_strptime(TRIM(at_text), '%Y-%m-%dT%H:%M:%SZ')) END AS abstracted_at,
       CASE WHEN json_type(v, '$.note_length_chars') IN ('UBIGINT', 'BIGINT')
            THEN TRY_CAST(json_extract(v, '$.note_length_chars') AS INTEGER) END AS note_length_chars,
       CASE WHEN json_type(v, '$.error') = 'VARCHAR' THEN json_extract_string(v, '$.error') END AS error
FROM f
