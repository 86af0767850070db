SELECT NA(id) AS value, count(*) AS occurrence_count FROM encounters
WHERE NA(id) IS NOT NULL GROUP BY NA(id) HAVING count(*) > 1
