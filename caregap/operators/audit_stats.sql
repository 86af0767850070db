WITH g AS (
    SELECT count(*) AS n, count(*) FILTER (WHERE has_care_gap) AS gaps,
           sum(CAST(coalesce(confidence_score, 0) AS DECIMAL(38,12))) AS conf_sum,
           count(*) FILTER (WHERE confidence_score IS NOT NULL AND confidence_score < 0.6) AS low,
           max(abstracted_at) AS last_at
    FROM {{_first_audit_events}} e
)
SELECT n AS total_abstractions, gaps AS gaps_identified, PCT(gaps, n) AS gap_rate_pct,
       CASE WHEN n > 0 THEN floor(CAST(conf_sum * 2000 + n AS DOUBLE) / (2 * n)) / 1000 END AS avg_confidence_score,
       low AS low_confidence_flags, last_at AS last_abstracted_at
FROM g
