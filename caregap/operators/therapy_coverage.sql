WITH c AS (SELECT count(*) AS n, count(*) FILTER (WHERE on_beta_blocker) AS bb,
                  count(*) FILTER (WHERE on_ace_arb) AS ace FROM {{_runner_slice}} s)
SELECT 'beta_blocker' AS therapy_class, bb AS on_count, n - bb AS missing_count, PCT(bb, n) AS on_pct,
       PCT(n - bb, n) AS missing_pct FROM c
UNION ALL SELECT 'ace_arb', ace, n - ace, PCT(ace, n), PCT(n - ace, n) FROM c
