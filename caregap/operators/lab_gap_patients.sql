-- Diabetes cohort patients with any HbA1c reading since 2025-07-01 at or above its threshold.
SELECT DISTINCT o.patient_id
FROM {{stage_observations}} o
JOIN (SELECT * FROM {{_spec_codes}} s WHERE measure_name = 'DM_CONTROL_GAP' AND kind = 'lab') t
  ON o.loinc_code = t.code
WHERE o.observation_date >= DATE '2025-07-01'
  AND CASE WHEN t.direction = 'less_than' THEN o.observation_value_numeric >= t.threshold
           ELSE o.observation_value_numeric <= t.threshold END
  AND o.patient_id IN (SELECT patient_id FROM {{_dm_diagnosed}} d)
