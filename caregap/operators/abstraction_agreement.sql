WITH e AS (
    SELECT patient_id, measure_name, has_care_gap,
           row_number() OVER (PARTITION BY patient_id, measure_name
                              ORDER BY abstracted_at DESC NULLS LAST, audit_id DESC NULLS LAST) AS rn
    FROM {{read_audit}} a
), pairs AS (
    SELECT e.measure_name, e.has_care_gap AS model_gap, r.has_gap AS rule_gap
    FROM e JOIN {{_config_registry}} r ON r.patient_id = e.patient_id AND r.quality_measure = e.measure_name
    WHERE e.rn = 1
), g AS (
    SELECT measure_name, count(*) AS matched, count(*) FILTER (WHERE model_gap = rule_gap) AS agree,
           count(*) FILTER (WHERE model_gap <> rule_gap) AS disagree,
           count(*) FILTER (WHERE model_gap IS NULL) AS model_null
    FROM pairs GROUP BY measure_name
)
SELECT measure_name, matched, agree, disagree, model_null, PCT(agree, agree + disagree) AS agreement_pct FROM g
