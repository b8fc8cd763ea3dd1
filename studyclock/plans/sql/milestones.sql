-- The milestones of each study in the status log, known or not.
SELECT
    study_fk AS study_id,
    min(created_at) AS first_status_at,
    min(created_at) FILTER (status = 'ASSIGNED') AS first_assigned_at,
    min(created_at) FILTER (status = 'REPORTED') AS first_reported_at,
    min(created_at) FILTER (status IN ('MERGED', 'DELETED', 'COMPLETED')) AS closed_at,
    max(created_at) FILTER (status = 'COMPLETED') AS last_completed_at,
    last(by_user_fk ORDER BY created_at, id)
        FILTER (status = 'REPORTED' AND by_user_fk IS NOT NULL) AS last_reporter_id,
    last(status ORDER BY created_at, id) FILTER (status IS NOT NULL) AS current_status,
    max(created_at) FILTER (status IS NOT NULL) AS status_at
FROM study_statuses
WHERE study_fk IS NOT NULL
GROUP BY study_fk
