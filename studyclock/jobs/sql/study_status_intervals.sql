WITH marked AS (
    SELECT *, status IS DISTINCT FROM lag(status) OVER in_order AS opens
    FROM $status_events
    WINDOW in_order AS (PARTITION BY study_fk ORDER BY created_at, id)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY study_fk ORDER BY created_at, id) AS seq
    FROM marked
)
SELECT
    study_fk AS study_id, seq, status, min(created_at) AS valid_from,
    lead(min(created_at)) OVER (PARTITION BY study_fk ORDER BY seq) AS valid_to,
    max(by_user_fk) FILTER (opens) AS set_by, count(*) AS row_count
FROM numbered
GROUP BY study_fk, seq, status
