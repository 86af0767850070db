WITH e AS (
    SELECT NA(id) AS id, NA(patient) AS patient, NA(encounterclass) AS cls, NA("start") AS s,
           NA(description) AS description
    FROM encounters
)
SELECT id AS encounter_id, patient AS patient_id, cls AS encounter_class,
       CASE WHEN regexp_full_match(TRIM(s), '[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2}Z)?')
            THEN CAST(try_strptime(substr(TRIM(s), 1, 10), '%Y-%m-%d') AS DATE) END AS encounter_date,
       description
FROM e WHERE id IS NOT NULL
