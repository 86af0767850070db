WITH c AS (
    SELECT count(*) AS s1, count(*) FILTER (WHERE has_qualifying_encounter) AS s2,
           count(*) FILTER (WHERE NOT has_care_gap) AS s3
    FROM {{runner_registry}} r
)
SELECT 1 AS stage_order, 'HF Diagnosed' AS stage, s1 AS patients, PCT(s1, s1) AS pct_of_initial FROM c
UNION ALL SELECT 2, 'Qualifying Encounter', s2, PCT(s2, s1) FROM c
UNION ALL SELECT 3, 'Receiving Full GDMT', s3, PCT(s3, s1) FROM c
