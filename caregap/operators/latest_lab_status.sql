WITH t AS (SELECT * FROM {{_spec_codes}} s WHERE measure_name = 'DM_CONTROL_GAP' AND kind = 'lab'),
r AS (
    SELECT o.patient_id, o.loinc_code, o.observation_date, o.observation_value_numeric AS v, t.threshold, t.direction,
           row_number() OVER (PARTITION BY o.patient_id, o.loinc_code ORDER BY o.observation_date DESC,
               CASE WHEN t.direction = 'less_than' THEN o.observation_value_numeric
                    ELSE -o.observation_value_numeric END DESC) AS rn
    FROM {{stage_observations}} o JOIN t ON o.loinc_code = t.code
    WHERE o.observation_date >= DATE '2025-07-01' AND o.observation_value_numeric IS NOT NULL
      AND o.patient_id IN (SELECT patient_id FROM {{_dm_diagnosed}} d)
)
SELECT patient_id, loinc_code, observation_date, v AS observation_value,
       CASE WHEN direction = 'less_than' THEN v >= threshold ELSE v <= threshold END AS is_failing
FROM r WHERE rn = 1
