-- Every patient passes eight choices of filters, or fewer with missing values; each choice counts those that pass it.
WITH r AS (SELECT * FROM {{_runner_slice}} s),
p AS (
    SELECT CASE WHEN g THEN gender END AS gender, CASE WHEN c THEN race END AS race, CASE WHEN s THEN state END AS state,
           has_care_gap, on_beta_blocker, on_ace_arb
    FROM r, (VALUES (true), (false)) a(g), (VALUES (true), (false)) b(c), (VALUES (true), (false)) e(s)
    WHERE (NOT g OR gender IS NOT NULL) AND (NOT c OR race IS NOT NULL) AND (NOT s OR state IS NOT NULL)
), n AS (
    SELECT gender, race, state, count(*) AS total, count(*) FILTER (WHERE has_care_gap) AS gaps,
           count(*) FILTER (WHERE on_beta_blocker) AS bb, count(*) FILTER (WHERE on_ace_arb) AS ace
    FROM p GROUP BY gender, race, state
)
SELECT gender, race, state, total, gaps, total - gaps AS fully_treated, PCT(gaps, total) AS gap_rate_pct,
       PCT(bb, total) AS beta_blocker_rate_pct, PCT(ace, total) AS ace_arb_rate_pct
FROM n
