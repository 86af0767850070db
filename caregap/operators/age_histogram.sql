WITH r AS (SELECT age, has_care_gap FROM {{runner_registry}} x WHERE age IS NOT NULL),
b AS (SELECT min(age) AS lo, max(age) AS hi FROM r),
k AS (
    SELECT r.has_care_gap, b.lo, b.hi,
           CASE WHEN b.hi = b.lo THEN 1
                ELSE least(CAST((r.age - b.lo) * 20 // (b.hi - b.lo) AS INTEGER) + 1, 20) END AS bin
    FROM r, b
)
SELECT bin, has_care_gap,
       CASE WHEN hi = lo THEN CAST(lo AS DOUBLE) ELSE lo + (bin - 1) * (hi - lo) / 20.0 END AS bin_lo,
       CASE WHEN hi = lo THEN CAST(lo AS DOUBLE) ELSE lo + bin * (hi - lo) / 20.0 END AS bin_hi,
       count(*) AS patient_count
FROM k GROUP BY bin, has_care_gap, lo, hi
