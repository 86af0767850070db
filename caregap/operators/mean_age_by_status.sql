WITH g AS (SELECT has_care_gap, sum(age) AS s, count(age) AS n, count(*) AS patient_count
           FROM {{runner_registry}} r GROUP BY has_care_gap)
SELECT has_care_gap,
       CASE WHEN n > 0 THEN floor((20 * s + n) / (2 * n)) / 10 END AS mean_age,
       patient_count
FROM g
