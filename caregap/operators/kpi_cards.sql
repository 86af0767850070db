WITH g AS (
    SELECT count(*) AS total, count(*) FILTER (WHERE has_care_gap) AS gaps,
           count(*) FILTER (WHERE on_beta_blocker) AS bb, count(*) FILTER (WHERE on_ace_arb) AS ace
    FROM {{_runner_slice}} s
)
SELECT total, gaps, total - gaps AS fully_treated, coalesce(PCT(gaps, total), 0.0) AS gap_rate_pct,
       (1000 - coalesce(PCT(gaps, total), 0.0) * 10) / 10 AS treated_rate_pct,
       coalesce(PCT(bb, total), 0.0) AS beta_blocker_rate_pct, coalesce(PCT(ace, total), 0.0) AS ace_arb_rate_pct
FROM g
