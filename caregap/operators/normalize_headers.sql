SELECT NA(id) AS id, NA("start") AS "start", NA("stop") AS "stop",
       NA(patient) AS patient, NA(organization) AS organization, NA(provider) AS provider,
       NA(payer) AS payer, NA(encounterclass) AS encounterclass, NA(code) AS code,
       NA(description) AS description, NA(base_encounter_cost) AS base_encounter_cost, NA(total_claim_cost) AS total_claim_cost,
       NA(payer_coverage) AS payer_coverage, NA(reasoncode) AS reasoncode, NA(reasondescription) AS reasondescription
FROM encounters
