-- The studies whose patient is known.
SELECT *, client_fk || ':' || upper(trim(patient_id, ' ')) AS patient
FROM studies
WHERE client_fk IS NOT NULL AND upper(trim(patient_id, ' ')) NOT IN ('', 'NA', '0')
