SELECT gap_reason, count(*) AS patient_count FROM {{runner_registry}} r WHERE has_care_gap
GROUP BY gap_reason ORDER BY patient_count DESC, gap_reason
