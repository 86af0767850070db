SELECT NA("start") AS "start", NA("stop") AS "stop", NA(patient) AS patient, NA(encounter) AS encounter,
       NA(code) AS code, NA(description) AS description
FROM conditions
