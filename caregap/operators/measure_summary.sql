WITH g AS (
    SELECT quality_measure, condition, count(*) AS total_patients,
           count(*) FILTER (WHERE has_care_gap) AS patients_with_gap,
           count(*) FILTER (WHERE NOT has_care_gap) AS patients_on_gdmt
    FROM {{runner_registry}} r GROUP BY quality_measure, condition
)
SELECT quality_measure, condition, total_patients, patients_with_gap, patients_on_gdmt,
       PCT(patients_with_gap, total_patients) AS gap_rate_pct, PCT(patients_on_gdmt, total_patients) AS gdmt_adherence_pct
FROM g
