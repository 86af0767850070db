-- A gap opens on a date whose neighbour before it has none, and is followed to the first later date without one.
WITH d AS (SELECT CAST(d AS DATE) AS day FROM generate_series(TIMESTAMP '2025-07-01', TIMESTAMP '2026-07-01', INTERVAL 1 MONTH) g(d)),
h AS (SELECT * FROM {{snapshot_gap_registry}} s),
gap AS (SELECT patient_id, as_of_date AS day, gap_reason FROM h WHERE has_care_gap),
opened AS (
    SELECT g.* FROM gap g LEFT JOIN gap b ON b.patient_id = g.patient_id AND b.day = g.day - INTERVAL 1 MONTH WHERE b.day IS NULL
), ends AS (
    SELECT o.patient_id, o.day AS opened_on, o.gap_reason AS first_reason, min(d.day) AS closed_on
    FROM opened o LEFT JOIN d ON d.day > o.day AND NOT EXISTS (SELECT 1 FROM gap x WHERE x.patient_id = o.patient_id AND x.day = d.day)
    GROUP BY ALL
), span AS (
    SELECT e.*, max(g.day) AS last_seen_on, count(*) AS snapshots, arg_max(g.gap_reason, g.day) AS last_reason
    FROM ends e JOIN gap g ON g.patient_id = e.patient_id AND g.day >= e.opened_on AND (e.closed_on IS NULL OR g.day < e.closed_on)
    GROUP BY ALL
)
SELECT patient_id, opened_on, last_seen_on, closed_on, snapshots, first_reason, last_reason,
       CASE WHEN closed_on IS NULL THEN 'open'
            WHEN EXISTS (SELECT 1 FROM h WHERE h.patient_id = span.patient_id AND h.as_of_date = closed_on) THEN 'treated'
            ELSE 'left_registry' END AS outcome
FROM span
