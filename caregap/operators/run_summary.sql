WITH r AS (SELECT * FROM {{_config_registry}} x WHERE quality_measure = 'HF_GDMT_GAP'),
g AS (
    SELECT count(*) AS total, count(*) FILTER (WHERE is_treated) AS treated, count(*) FILTER (WHERE has_gap) AS gaps
    FROM r
)
SELECT ms.condition_name AS condition, ms.measure_name AS quality_measure, total, treated, gaps,
       coalesce(PCT(gaps, total), 0.0) AS gap_rate_pct, (1000 - coalesce(PCT(gaps, total), 0.0) * 10) / 10 AS adherence_pct
FROM g, measure_specs ms WHERE ms.measure_name = 'HF_GDMT_GAP'
