SELECT *, list_filter([CASE WHEN NA(id) IS NULL THEN 'id' END, CASE WHEN NA(birthdate) IS NULL THEN 'birthdate' END,
                       CASE WHEN NA(gender) IS NULL THEN 'gender' END], lambda x: x IS NOT NULL) AS null_columns
FROM patients
WHERE NA(id) IS NULL OR NA(birthdate) IS NULL OR NA(gender) IS NULL
