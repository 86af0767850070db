WITH v AS (
    SELECT patient_id, count(*) AS n FROM {{stage_encounters}} e
    WHERE encounter_date BETWEEN DATE '2025-07-01' AND DATE '2026-07-01' GROUP BY patient_id
)
SELECT r.patient_id, r.gender, r.race, r.age, r.state, r.zip, r.is_treated, r.has_gap, r.condition,
       r.quality_measure, r.gap_reason, r.identified_at
FROM {{_config_registry}} r
JOIN measure_specs ms ON ms.measure_name = r.quality_measure
LEFT JOIN v ON v.patient_id = r.patient_id
WHERE r.quality_measure = 'HF_GDMT_GAP' AND (NOT ms.encounter_required OR coalesce(v.n, 0) >= ms.min_encounters)
ORDER BY r.has_gap DESC, r.patient_id
