-- One row per non-NULL id: the row with the latest valid birth date (NULL last), ties to the
-- greatest address, first, last; age counts calendar-year boundaries to 2026-07-01.
WITH p AS (
    SELECT NA(id) AS id, NA(birthdate) AS birthdate, NA(address) AS address, NA("first") AS fname,
           NA("last") AS lname, NA(gender) AS gender, NA(race) AS race, NA(ethnicity) AS ethnicity,
           NA(city) AS city, NA(state) AS state, NA(zip) AS zip
    FROM patients
), t AS (
    SELECT id AS patient_id, DATE(birthdate) AS birth_date, address, fname, lname,
           upper(TRIM(gender)) AS gender, upper(TRIM(race)) AS race, upper(TRIM(ethnicity)) AS ethnicity,
           city, state, zip
    FROM p WHERE id IS NOT NULL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY birth_date DESC NULLS LAST,
        address DESC NULLS LAST, fname DESC NULLS LAST, lname DESC NULLS LAST, gender DESC NULLS LAST,
        race DESC NULLS LAST, ethnicity DESC NULLS LAST, city DESC NULLS LAST, state DESC NULLS LAST,
        zip DESC NULLS LAST) AS rn
    FROM t
)
SELECT patient_id, birth_date, CAST(2026 - year(birth_date) AS INTEGER) AS age, gender, race, ethnicity,
       city, state, zip
FROM r WHERE rn = 1
