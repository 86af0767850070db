WITH g AS (
    SELECT quality_measure AS measure_name, organization, count(*) AS patients, count(*) FILTER (WHERE has_gap) AS gaps
    FROM {{_config_registry}} r LEFT JOIN {{_patient_organizations}} o USING (patient_id)
    GROUP BY quality_measure, organization
)
SELECT *, PCT(gaps, patients) AS gap_rate_pct FROM g
