WITH c AS (
    SELECT least(CAST(floor(confidence_score * 10) AS INTEGER) + 1, 10) AS bin, count(*) AS events
    FROM {{flatten_audit}} f WHERE confidence_score BETWEEN 0 AND 1 GROUP BY 1
)
SELECT CAST(b.bin AS INTEGER) AS bin, (b.bin - 1) / 10.0 AS bin_lo, b.bin / 10.0 AS bin_hi, coalesce(c.events, 0) AS events
FROM (SELECT unnest(range(1, 11)) AS bin) b LEFT JOIN c ON c.bin = b.bin
ORDER BY b.bin
