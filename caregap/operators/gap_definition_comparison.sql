WITH v AS (
    SELECT patient_id, 'mart' AS d, has_care_gap AS g FROM {{gap_registry}} a
    UNION ALL SELECT patient_id, 'config', has_gap FROM {{measure_registry}} b
    UNION ALL SELECT patient_id, 'macro', has_gap FROM {{detect_gaps}} c
    UNION ALL SELECT patient_id, 'runner', has_care_gap FROM {{runner_registry}} d
    UNION ALL SELECT patient_id, 'active', has_care_gap FROM {{active_therapy_registry}} e
), w AS (
    SELECT patient_id,
           bool_or(g) FILTER (WHERE d = 'mart') AS mart_gap, bool_or(g) FILTER (WHERE d = 'config') AS config_gap,
           bool_or(g) FILTER (WHERE d = 'macro') AS macro_gap, bool_or(g) FILTER (WHERE d = 'runner') AS runner_gap,
           bool_or(g) FILTER (WHERE d = 'active') AS active_gap
    FROM v WHERE patient_id IS NOT NULL GROUP BY patient_id
)
SELECT *, n_gap > 0 AND n_gap < n_definitions AS disagree FROM (
SELECT *, CAST((mart_gap IS NOT NULL)::INT + (config_gap IS NOT NULL)::INT + (macro_gap IS NOT NULL)::INT
          + (runner_gap IS NOT NULL)::INT + (active_gap IS NOT NULL)::INT AS INTEGER) AS n_definitions,
       CAST(coalesce(mart_gap::INT, 0) + coalesce(config_gap::INT, 0) + coalesce(macro_gap::INT, 0)
          + coalesce(runner_gap::INT, 0) + coalesce(active_gap::INT, 0) AS INTEGER) AS n_gap
FROM w
)
