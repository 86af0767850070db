WITH r AS (SELECT * FROM {{gap_registry}} g),
c AS (
    SELECT count(*) AS total, count(*) FILTER (WHERE on_full_gdmt) AS full_gdmt,
           count(*) FILTER (WHERE has_care_gap) AS gaps, count(*) FILTER (WHERE missing_beta_blocker) AS miss_bb,
           count(*) FILTER (WHERE missing_ace_arb) AS miss_ace, count(*) FILTER (WHERE on_beta_blocker) AS on_bb,
           count(*) FILTER (WHERE on_ace_arb) AS on_ace, count(*) FILTER (WHERE gender = 'M') AS male,
           count(*) FILTER (WHERE gender = 'F') AS female, avg(age) AS avg_age
    FROM r
)
SELECT total AS total_patients_in_cohort, full_gdmt AS patients_on_full_gdmt, gaps AS patients_with_gap,
       miss_bb AS missing_beta_blocker_count, miss_ace AS missing_ace_arb_count, on_bb AS on_beta_blocker_count,
       on_ace AS on_ace_arb_count, PCT(gaps, total) AS gap_rate_pct, PCT(full_gdmt, total) AS gdmt_adherence_pct,
       PCT(on_bb, total) AS beta_blocker_rate_pct, PCT(on_ace, total) AS ace_arb_rate_pct,
       male AS male_patients, female AS female_patients, avg_age AS avg_patient_age,
       DATE '2026-07-01' AS as_of_date, TIMESTAMP '2026-07-01 06:00:00' AS summary_generated_at
FROM c
