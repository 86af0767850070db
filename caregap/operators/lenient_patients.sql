-- One row per id (NULL ids one group): the smallest birthdate text, NULLs last; ties to the smallest
-- address, first, last, NULLs last.
WITH p AS (
    SELECT NA(id) AS id, NA(birthdate) AS birthdate, NA(address) AS address, NA("first") AS fname,
           NA("last") AS lname, NA(gender) AS gender, NA(race) AS race, NA(ethnicity) AS ethnicity,
           NA(state) AS state, NA(zip) AS zip
    FROM patients
), r AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY birthdate ASC NULLS LAST, address ASC NULLS LAST,
        fname ASC NULLS LAST, lname ASC NULLS LAST, gender ASC NULLS LAST, race ASC NULLS LAST,
        ethnicity ASC NULLS LAST, state ASC NULLS LAST, zip ASC NULLS LAST) AS rn
    FROM p
)
SELECT id AS patient_id, fname || ' ' || lname AS full_name, gender, race, ethnicity, state, zip, birthdate,
       CAST(2026 - year(DATE(birthdate)) AS INTEGER) AS age
FROM r WHERE rn = 1
