WITH g AS (
    SELECT as_of_date, count(*) AS patients, count(*) FILTER (WHERE has_care_gap) AS gaps
    FROM {{snapshot_gap_registry}} s GROUP BY as_of_date
), m AS (
    SELECT date_trunc('month', as_of_date) AS month, arg_max(patients, as_of_date) AS patients,
           arg_max(gaps, as_of_date) AS gaps
    FROM g GROUP BY 1
)
SELECT CAST(month AS DATE) AS month, patients, gaps, PCT(gaps, patients) AS gap_rate_pct FROM m ORDER BY month
