-- One event per audit_id (its first line by log_file, line_no); events without an id are all kept.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY audit_id ORDER BY log_file, line_no) AS rn
    FROM {{read_audit}} a WHERE audit_id IS NOT NULL
) WHERE rn = 1
UNION ALL
SELECT * FROM {{read_audit}} b WHERE audit_id IS NULL
