WITH e AS (
    SELECT a.*, row_number() OVER (PARTITION BY patient_id, measure_name
        ORDER BY abstracted_at DESC NULLS LAST, audit_id DESC NULLS LAST, log_file, line_no) AS place
    FROM {{read_audit}} a
    WHERE patient_id IS NOT NULL AND active_medications_mentioned IS NOT NULL
      AND measure_name IN (SELECT measure_name FROM measure_specs)
), c AS (
    SELECT measure_name, lookback_days, c.class_name AS class_name, c.rxnorm_codes AS codes, c.generic_names AS names
    FROM (SELECT measure_name, lookback_days, unnest(medication_classes) AS c FROM measure_specs)
), f AS (
    SELECT e.patient_id, e.measure_name, c.class_name,
           EXISTS (SELECT 1 FROM (SELECT unnest(e.active_medications_mentioned) AS m) x, (SELECT unnest(c.names) AS n) y
                   WHERE contains(lower(m), lower(n))) AS in_note,
           EXISTS (SELECT 1 FROM {{stage_medications}} m WHERE m.patient_id = e.patient_id AND list_contains(c.codes, m.rxnorm_code)
                   AND m.days_since_start <= c.lookback_days) AS prescribed
    FROM e JOIN c ON c.measure_name = e.measure_name WHERE e.place = 1
)
SELECT *, CASE WHEN in_note AND prescribed THEN 'both' WHEN in_note THEN 'note_only'
               WHEN prescribed THEN 'prescription_only' ELSE 'neither' END AS finding
FROM f
