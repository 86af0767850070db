WITH g AS (
    SELECT state, count(*) AS patients, count(*) FILTER (WHERE has_care_gap) AS gaps,
           count(*) FILTER (WHERE missing_beta_blocker) AS missing_beta_blocker,
           count(*) FILTER (WHERE missing_ace_arb) AS missing_ace_arb
    FROM {{gap_registry}} r GROUP BY state
)
SELECT state, patients, gaps, PCT(gaps, patients) AS gap_rate_pct, missing_beta_blocker, missing_ace_arb
FROM g ORDER BY patients DESC, state NULLS LAST
