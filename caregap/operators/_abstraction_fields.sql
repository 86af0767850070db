-- The thirteen abstraction fields of the JSON object j (NULL when j is not an object) over the rows of
-- the including query's "objs"; a value of another JSON type than expected is NULL.
SELECT *,
    CASE WHEN json_type(j, '$.has_qualifying_diagnosis') = 'BOOLEAN'
         THEN CAST(json_extract(j, '$.has_qualifying_diagnosis') AS BOOLEAN) END AS f_dx,
    CASE WHEN json_type(j, '$.qualifying_icd10_codes_found') = 'ARRAY'
         THEN list_transform(CAST(json_extract(j, '$.qualifying_icd10_codes_found') AS JSON[]),
              lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN json_extract_string(x, '$') END) END AS f_codes,
    CASE WHEN json_type(j, '$.active_medications_mentioned') = 'ARRAY'
         THEN list_transform(CAST(json_extract(j, '$.active_medications_mentioned') AS JSON[]),
              lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN json_extract_string(x, '$') END) END AS f_active,
    CASE WHEN json_type(j, '$.medications_explicitly_discontinued') = 'ARRAY'
         THEN list_transform(CAST(json_extract(j, '$.medications_explicitly_discontinued') AS JSON[]),
              lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN json_extract_string(x, '$') END) END AS f_stopped,
    CASE WHEN json_type(j, '$.lab_values_found') = 'ARRAY'
         THEN list_transform(CAST(json_extract(j, '$.lab_values_found') AS JSON[]),
              lambda x: CASE WHEN json_type(x) = 'OBJECT' AND json_type(x, '$.loinc_code') = 'VARCHAR'
                             THEN json_extract_string(x, '$.loinc_code') END) END AS f_lab_codes,
    CASE WHEN json_type(j, '$.lab_values_found') = 'ARRAY'
         THEN list_transform(CAST(json_extract(j, '$.lab_values_found') AS JSON[]),
              lambda x: CASE WHEN json_type(x) = 'OBJECT' AND json_type(x, '$.value') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
                             THEN CAST(json_extract(x, '$.value') AS DOUBLE) END) END AS f_lab_values,
    CASE WHEN json_type(j, '$.lab_values_found') = 'ARRAY'
         THEN list_transform(CAST(json_extract(j, '$.lab_values_found') AS JSON[]),
              lambda x: CASE WHEN json_type(x) = 'OBJECT' AND json_type(x, '$.units') = 'VARCHAR'
                             THEN json_extract_string(x, '$.units') END) END AS f_lab_units,
    CASE WHEN json_type(j, '$.lab_values_found') = 'ARRAY'
         THEN list_transform(CAST(json_extract(j, '$.lab_values_found') AS JSON[]),
              lambda x: CASE WHEN json_type(x) = 'OBJECT' AND json_type(x, '$.date') = 'VARCHAR'
                             THEN json_extract_string(x, '$.date') END) END AS f_lab_dates,
    CASE WHEN json_type(j, '$.has_care_gap') = 'BOOLEAN' THEN CAST(json_extract(j, '$.has_care_gap') AS BOOLEAN) END
        AS f_gap,
    CASE WHEN json_type(j, '$.gap_reason') = 'VARCHAR' THEN json_extract_string(j, '$.gap_reason') END AS f_reason,
    CASE WHEN json_type(j, '$.confidence_score') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')
         THEN CAST(json_extract(j, '$.confidence_score') AS DOUBLE) END AS f_conf,
    CASE WHEN json_type(j, '$.evidence_quote') = 'VARCHAR' THEN json_extract_string(j, '$.evidence_quote') END AS f_quote,
    CASE WHEN json_type(j, '$.abstractor_notes') = 'VARCHAR' THEN json_extract_string(j, '$.abstractor_notes') END
        AS f_notes
FROM objs
