WITH g AS (
    SELECT race, count(*) FILTER (WHERE has_care_gap) AS gap_count, count(*) AS total
    FROM {{runner_registry}} r WHERE race IS NOT NULL GROUP BY race
)
SELECT race, gap_count, total, PCT(gap_count, total) AS gap_rate FROM g ORDER BY gap_rate, race
