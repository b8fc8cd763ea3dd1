-- The hospital group's studies of the month to date.
SELECT studies.id AS study_id, client_name
FROM studies
JOIN client_sites ON client_sites.id = client_fk
WHERE client_name ILIKE '%ondravel%'
    AND created_at >= date_trunc('month', $as_of)
    AND created_at < $as_of + 1
