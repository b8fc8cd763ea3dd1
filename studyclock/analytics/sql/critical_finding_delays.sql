WITH flags AS (
    SELECT DISTINCT studies.id AS study_id, client_fk AS client_id, answer.created_at AS flagged_at
    FROM studies
    JOIN reports ON study_fk = studies.id
    JOIN $response_labels AS answer ON report_fk = reports.id
    WHERE lower(trim(label, ' ')) = 'critical'
),
waits AS (
    SELECT
        study_id, client_id, flagged_at,
        min(created_at) FILTER (status <> 'REOPENED' AND created_at >= flagged_at) AS closed_at,
        max(created_at) FILTER (status <> 'REOPENED' AND created_at < flagged_at) AS last_closed_at,
        max(created_at) FILTER (status = 'REOPENED' AND created_at <= flagged_at) AS reopened_at
    FROM flags
    LEFT JOIN study_statuses
        ON study_fk = study_id AND status IN ('REOPENED', 'COMPLETED', 'MERGED', 'DELETED')
    GROUP BY ALL
)
SELECT
    study_id, client_id, flagged_at, closed_at,
    CAST(floor(epoch(closed_at - flagged_at) / 60) AS BIGINT) AS wait_min
FROM waits
WHERE (last_closed_at IS NULL OR reopened_at > last_closed_at)
    AND (closed_at IS NULL OR closed_at > flagged_at + INTERVAL 30 MINUTE)
QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY flagged_at) = 1
