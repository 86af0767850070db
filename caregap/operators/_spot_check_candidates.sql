-- Counts for every gap patient; the seeded sample of ten is a subset of these rows.
WITH g AS (SELECT patient_id, gap_reason FROM {{gap_registry}} r WHERE has_care_gap)
SELECT g.patient_id, g.gap_reason, count(m.patient_id) AS total_medications,
       count(*) FILTER (WHERE m.rxnorm_code IN ('866511', '854901', '200031', '29046', '214354', '18867'))
           AS target_medications
FROM g LEFT JOIN {{stage_medications}} m ON m.patient_id = g.patient_id
GROUP BY g.patient_id, g.gap_reason
