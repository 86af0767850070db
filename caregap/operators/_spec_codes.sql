-- Flattened measure specs: one row per measure, kind, class and code (diagnosis codes undotted).
SELECT DISTINCT measure_name, 'diagnosis' AS kind, 'diagnosis' AS class_name, replace(code, '.', '') AS code,
       CAST(NULL AS DOUBLE) AS threshold, CAST(NULL AS VARCHAR) AS direction
FROM (SELECT measure_name, unnest(icd10_codes) AS code FROM measure_specs)
UNION ALL
SELECT DISTINCT measure_name, 'medication', class_name, code, CAST(NULL AS DOUBLE), CAST(NULL AS VARCHAR)
FROM (SELECT measure_name, c.class_name AS class_name, unnest(c.rxnorm_codes) AS code
      FROM (SELECT measure_name, unnest(medication_classes) AS c FROM measure_specs))
UNION ALL
SELECT DISTINCT measure_name, 'lab', t.name, t.loinc_code, CAST(t.threshold AS DOUBLE), t.direction
FROM (SELECT measure_name, unnest(lab_targets) AS t FROM measure_specs)
