SELECT
    studies.id AS study_id, client_fk AS client_id, modalities, studies.created_at,
    max(log.created_at) FILTER (status IN ('MERGED', 'DELETED', 'COMPLETED')) AS closed_at,
    max(log.created_at) FILTER (status = 'REOPENED') AS reopened_at
FROM studies
JOIN study_statuses AS log ON study_fk = studies.id
GROUP BY ALL
HAVING reopened_at > closed_at
