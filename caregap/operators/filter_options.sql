SELECT coalesce(list_sort(list(DISTINCT gender) FILTER (WHERE gender IS NOT NULL)), []) AS genders,
       coalesce(list_sort(list(DISTINCT race) FILTER (WHERE race IS NOT NULL)), []) AS races,
       CAST(min(age) AS INTEGER) AS min_age, CAST(max(age) AS INTEGER) AS max_age
FROM {{runner_registry}} r
