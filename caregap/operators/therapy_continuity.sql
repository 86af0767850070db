-- Day by day: which days of the lookback does some prescription cover?
WITH codes AS (SELECT * FROM {{_spec_codes}} s),
dx AS (
    SELECT DISTINCT codes.measure_name, c.patient_id
    FROM {{stage_conditions}} c JOIN codes ON codes.kind = 'diagnosis' AND c.icd10_code = codes.code WHERE c.is_active
), cls AS (
    SELECT measure_name, lookback_days, c.class_name AS class_name FROM (
        SELECT measure_name, CAST(lookback_days AS INTEGER) AS lookback_days, unnest(medication_classes) AS c FROM measure_specs)
), day AS (
    SELECT cls.*, i, DATE '2026-07-01' - CAST(i AS INTEGER) AS d FROM cls, generate_series(0, 2000) g(i) WHERE i < cls.lookback_days
), rx AS (
    SELECT DISTINCT codes.measure_name, codes.class_name, m.patient_id, m.med_start_date AS s, m.med_end_date AS e
    FROM {{stage_medications}} m JOIN codes ON codes.kind = 'medication' AND m.rxnorm_code = codes.code WHERE m.med_start_date IS NOT NULL
), hit AS (
    SELECT DISTINCT rx.measure_name, rx.class_name, rx.patient_id, day.i
    FROM rx JOIN day ON day.measure_name = rx.measure_name AND day.class_name = rx.class_name AND day.d >= rx.s
    WHERE rx.e IS NULL OR day.d < rx.e
), pause AS (
    SELECT *, i - coalesce(lag(i) OVER (PARTITION BY measure_name, class_name, patient_id ORDER BY i), -1) - 1 AS pause FROM hit
), g AS (
    SELECT measure_name, class_name, patient_id, count(*) AS n, max(pause) AS pause, max(i) AS oldest, min(i) = 0 AS now
    FROM pause GROUP BY ALL
)
SELECT dx.measure_name, dx.patient_id, cls.class_name, coalesce(g.n, 0) AS days_covered,
       coalesce(PCT(g.n, cls.lookback_days), 0.0) AS covered_pct,
       coalesce(greatest(g.pause, cls.lookback_days - 1 - g.oldest), cls.lookback_days) AS longest_break_days,
       coalesce(g.now, false) AS covered_now
FROM dx JOIN cls ON cls.measure_name = dx.measure_name
LEFT JOIN g ON g.measure_name = dx.measure_name AND g.patient_id = dx.patient_id AND g.class_name = cls.class_name
