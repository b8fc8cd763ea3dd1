-- The status rows that have a study and a status, each once.
SELECT DISTINCT * FROM study_statuses WHERE study_fk IS NOT NULL AND status IS NOT NULL
