WITH c AS (
    SELECT count(*) AS s1, count(*) FILTER (WHERE has_qualifying_encounter) AS s2,
           count(*) FILTER (WHERE has_qualifying_encounter AND (on_beta_blocker OR on_ace_arb)) AS s3,
           count(*) FILTER (WHERE has_qualifying_encounter AND on_beta_blocker AND on_ace_arb) AS s4
    FROM {{runner_registry}} r
)
SELECT 1 AS stage_order, 'diagnosed' AS stage, s1 AS patients, CAST(NULL AS DOUBLE) AS pct_of_previous FROM c
UNION ALL SELECT 2, 'seen', s2, PCT(s2, s1) FROM c
UNION ALL SELECT 3, 'on_therapy', s3, PCT(s3, s2) FROM c
UNION ALL SELECT 4, 'gap_closed', s4, PCT(s4, s3) FROM c
