WITH gap AS (
    SELECT patient_id, count(*) AS open_gaps, list(quality_measure ORDER BY quality_measure) AS measures,
           list(gap_reason ORDER BY quality_measure) AS gap_reasons
    FROM {{_config_registry}} r WHERE has_gap GROUP BY patient_id
), p AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY b DESC NULLS LAST, address DESC NULLS LAST, f DESC NULLS LAST, l DESC NULLS LAST,
        upper(g) DESC NULLS LAST, upper(r) DESC NULLS LAST, upper(e) DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST, zip DESC NULLS LAST) AS place
    FROM (SELECT NA(id) AS id, DATE(birthdate) AS b, NA(address) AS address, NA("first") AS f, NA("last") AS l, TRIM(gender) AS g, TRIM(race) AS r,
                 TRIM(ethnicity) AS e, NA(city) AS city, NA(state) AS state, NA(zip) AS zip FROM patients)
)
SELECT gap.patient_id, p.f AS first_name, p.l AS last_name, p.address, p.city, p.state, p.zip, o.organization, gap.open_gaps, gap.measures,
       gap.gap_reasons
FROM gap JOIN p ON p.id = gap.patient_id AND p.place = 1
LEFT JOIN {{_patient_organizations}} o ON o.patient_id = gap.patient_id
WHERE gap.patient_id NOT IN (SELECT id FROM patients WHERE id IS NOT NULL AND DATE(deathdate) <= DATE '2026-07-01')
