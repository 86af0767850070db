SELECT 'patients' AS table_name, count(*) AS row_count, 27 AS column_count FROM patients
UNION ALL SELECT 'encounters', count(*), 15 FROM encounters
UNION ALL SELECT 'conditions', count(*), 6 FROM conditions
UNION ALL SELECT 'medications', count(*), 13 FROM medications
UNION ALL SELECT 'observations', count(*), 9 FROM observations
