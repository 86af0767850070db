SELECT 'gender' AS dimension, gender AS value, has_care_gap, count(*) AS patient_count
FROM {{runner_registry}} r GROUP BY gender, has_care_gap
UNION ALL
SELECT 'race', race, has_care_gap, count(*) FROM {{runner_registry}} r2 GROUP BY race, has_care_gap
