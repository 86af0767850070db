WITH s AS (SELECT *, count(*) OVER (PARTITION BY measure_name) AS copies FROM measure_specs),
p AS (
    SELECT measure_name, list_sort(list_filter([
        CASE WHEN measure_name IS NULL OR TRIM(measure_name) = '' THEN 'no_measure_name' END,
        CASE WHEN condition_name IS NULL OR TRIM(condition_name) = '' THEN 'no_condition' END,
        CASE WHEN icd10_codes IS NULL OR len(icd10_codes) = 0 THEN 'no_diagnosis_codes' END,
        CASE WHEN NOT coalesce(list_bool_or(list_transform(medication_classes,
                                   lambda c: coalesce(len(c.rxnorm_codes), 0) > 0)), false)
                  AND coalesce(len(lab_targets), 0) = 0 THEN 'no_interventions' END,
        CASE WHEN coalesce(list_bool_or(list_transform(medication_classes,
                               lambda c: coalesce(len(c.rxnorm_codes), 0) = 0)), false) THEN 'empty_class' END,
        CASE WHEN coalesce(list_bool_or(list_transform(lab_targets,
                               lambda t: t.loinc_code IS NULL OR t.threshold IS NULL
                                         OR coalesce(t.direction NOT IN ('less_than', 'greater_than'), true))), false)
             THEN 'bad_lab_target' END,
        CASE WHEN lookback_days IS NULL OR lookback_days <= 0 THEN 'bad_lookback' END,
        CASE WHEN coalesce(encounter_required, false) AND (min_encounters IS NULL OR min_encounters < 1)
             THEN 'bad_min_encounters' END,
        CASE WHEN measure_name IS NOT NULL AND copies > 1 THEN 'duplicate_name' END
    ], lambda x: x IS NOT NULL)) AS problems
    FROM s
)
SELECT measure_name, problems, len(problems) = 0 AS valid FROM p
