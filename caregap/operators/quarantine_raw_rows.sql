SELECT table_name, column_name, problem, value, count(*) AS row_count FROM (
SELECT 'patients' AS table_name, 'id' AS column_name, 'missing' AS problem, CAST(NULL AS VARCHAR) AS value FROM patients WHERE NA(id) IS NULL
UNION ALL
SELECT 'encounters' AS table_name, 'id' AS column_name, 'missing' AS problem, CAST(NULL AS VARCHAR) AS value FROM encounters WHERE NA(id) IS NULL
UNION ALL
SELECT 'encounters' AS table_name, 'patient' AS column_name, 'missing' AS problem, CAST(NULL AS VARCHAR) AS value FROM encounters WHERE NA(patient) IS NULL
UNION ALL
SELECT 'conditions' AS table_name, 'patient' AS column_name, 'missing' AS problem, CAST(NULL AS VARCHAR) AS value FROM conditions WHERE NA(patient) IS NULL
UNION ALL
SELECT 'conditions' AS table_name, 'code' AS column_name, 'missing' AS problem, CAST(NULL AS VARCHAR) AS value FROM conditions WHERE NA(code) IS NULL
UNION ALL
SELECT 'medications' AS table_name, 'patient' AS column_name, 'missing' AS problem, CAST(NULL AS VARCHAR) AS value FROM medications WHERE NA(patient) IS NULL
UNION ALL
SELECT 'medications' AS table_name, 'code' AS column_name, 'missing' AS problem, CAST(NULL AS VARCHAR) AS value FROM medications WHERE NA(code) IS NULL
UNION ALL
SELECT 'observations' AS table_name, 'patient' AS column_name, 'missing' AS problem, CAST(NULL AS VARCHAR) AS value FROM observations WHERE NA(patient) IS NULL
UNION ALL
SELECT 'observations' AS table_name, 'code' AS column_name, 'missing' AS problem, CAST(NULL AS VARCHAR) AS value FROM observations WHERE NA(code) IS NULL
UNION ALL
SELECT 'patients', 'birthdate', 'unreadable', birthdate FROM patients WHERE NA(birthdate) IS NOT NULL
    AND DATE(birthdate) IS NULL
UNION ALL
SELECT 'encounters', 'start', 'unreadable', "start" FROM encounters WHERE NA("start") IS NOT NULL
    AND CASE WHEN regexp_full_match(TRIM("start"), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(TRIM("start"), '%Y-%m-%dT%H:%M:%SZ') END IS NULL
UNION ALL
SELECT 'encounters', 'stop', 'unreadable', "stop" FROM encounters WHERE NA("stop") IS NOT NULL
    AND CASE WHEN regexp_full_match(TRIM("stop"), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(TRIM("stop"), '%Y-%m-%dT%H:%M:%SZ') END IS NULL
UNION ALL
SELECT 'encounters', 'base_encounter_cost', 'unreadable', base_encounter_cost FROM encounters WHERE NA(base_encounter_cost) IS NOT NULL
    AND CASE WHEN regexp_full_match(TRIM(base_encounter_cost), '-?[0-9]+([.][0-9]{1,2})?') THEN TRY_CAST(TRIM(base_encounter_cost) AS DECIMAL(18,2)) END IS NULL
UNION ALL
SELECT 'encounters', 'total_claim_cost', 'unreadable', total_claim_cost FROM encounters WHERE NA(total_claim_cost) IS NOT NULL
    AND CASE WHEN regexp_full_match(TRIM(total_claim_cost), '-?[0-9]+([.][0-9]{1,2})?') THEN TRY_CAST(TRIM(total_claim_cost) AS DECIMAL(18,2)) END IS NULL
UNION ALL
SELECT 'encounters', 'payer_coverage', 'unreadable', payer_coverage FROM encounters WHERE NA(payer_coverage) IS NOT NULL
    AND CASE WHEN regexp_full_match(TRIM(payer_coverage), '-?[0-9]+([.][0-9]{1,2})?') THEN TRY_CAST(TRIM(payer_coverage) AS DECIMAL(18,2)) END IS NULL
UNION ALL
SELECT 'conditions', 'start', 'unreadable', "start" FROM conditions WHERE NA("start") IS NOT NULL
    AND DATE("start") IS NULL
UNION ALL
SELECT 'conditions', 'stop', 'unreadable', "stop" FROM conditions WHERE NA("stop") IS NOT NULL
    AND DATE("stop") IS NULL
UNION ALL
SELECT 'medications', 'start', 'unreadable', "start" FROM medications WHERE NA("start") IS NOT NULL
    AND DATE("start") IS NULL
UNION ALL
SELECT 'medications', 'stop', 'unreadable', "stop" FROM medications WHERE NA("stop") IS NOT NULL
    AND DATE("stop") IS NULL
UNION ALL
SELECT 'observations', 'date', 'unreadable', "date" FROM observations WHERE NA("date") IS NOT NULL
    AND DATE("date") IS NULL
UNION ALL
SELECT 'observations', 'value', 'unreadable', "value" FROM observations WHERE NA("value") IS NOT NULL AND lower(TRIM(type)) = 'numeric'
    AND CASE WHEN regexp_full_match(TRIM("value"), '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST(TRIM("value") AS DECIMAL(10,4)) END IS NULL
) GROUP BY ALL
