WITH n AS (
    SELECT 'not_null_patients_id' AS test_name, count(*) FILTER (WHERE NA(id) IS NULL) AS violations FROM patients
    UNION ALL SELECT 'not_null_patients_birthdate', count(*) FILTER (WHERE NA(birthdate) IS NULL) FROM patients
    UNION ALL SELECT 'not_null_patients_gender', count(*) FILTER (WHERE NA(gender) IS NULL) FROM patients
    UNION ALL SELECT 'not_null_encounters_id', count(*) FILTER (WHERE NA(id) IS NULL) FROM encounters
    UNION ALL SELECT 'not_null_encounters_patient', count(*) FILTER (WHERE NA(patient) IS NULL) FROM encounters
    UNION ALL SELECT 'not_null_conditions_patient', count(*) FILTER (WHERE NA(patient) IS NULL) FROM conditions
    UNION ALL SELECT 'not_null_conditions_code', count(*) FILTER (WHERE NA(code) IS NULL) FROM conditions
    UNION ALL SELECT 'not_null_medications_patient', count(*) FILTER (WHERE NA(patient) IS NULL) FROM medications
    UNION ALL SELECT 'not_null_medications_code', count(*) FILTER (WHERE NA(code) IS NULL) FROM medications
    UNION ALL SELECT 'not_null_observations_patient', count(*) FILTER (WHERE NA(patient) IS NULL) FROM observations
    UNION ALL SELECT 'not_null_observations_code', count(*) FILTER (WHERE NA(code) IS NULL) FROM observations
    UNION ALL SELECT 'unique_patients_id', count(*) FROM (
        SELECT NA(id) AS v FROM patients WHERE NA(id) IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'unique_encounters_id', count(*) FROM {{check_unique}} u
    UNION ALL SELECT 'assert_no_duplicate_patients', count(*) FROM {{check_duplicate_patients}} d
    UNION ALL SELECT 'assert_valid_icd10_codes', count(*) FROM {{check_icd10_format}} i
    UNION ALL SELECT 'assert_gap_flag_logic', count(*) FROM {{check_gap_flags}} g
)
SELECT test_name, violations, violations = 0 AS passed FROM n
