SELECT patient_id, organization FROM (
    SELECT patient_id, organization, row_number() OVER (
        PARTITION BY patient_id ORDER BY count(DISTINCT d) DESC, max(d) DESC, organization) AS place
    FROM (SELECT NA(patient) AS patient_id, NA(organization) AS organization, CAST(try_strptime(TRIM("start"), '%Y-%m-%dT%H:%M:%SZ') AS DATE) AS d
          FROM encounters WHERE NA(id) IS NOT NULL)
    WHERE patient_id IS NOT NULL AND organization IS NOT NULL AND d BETWEEN DATE '2025-07-01' AND DATE '2026-07-01'
    GROUP BY patient_id, organization
) WHERE place = 1
