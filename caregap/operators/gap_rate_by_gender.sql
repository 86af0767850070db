WITH g AS (
    SELECT gender, count(*) FILTER (WHERE has_care_gap) AS gap_count, count(*) AS total
    FROM {{runner_registry}} r WHERE gender IS NOT NULL GROUP BY gender
)
SELECT gender, gap_count, total, PCT(gap_count, total) AS gap_rate FROM g
