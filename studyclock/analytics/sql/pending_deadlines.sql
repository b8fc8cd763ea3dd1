WITH pending AS (
    SELECT
        studies.id AS study_id, studies.created_at,
        last(status ORDER BY log.created_at, log.id) AS current_status
    FROM studies
    LEFT JOIN $status_events AS log ON study_fk = studies.id AND log.created_at < '2024-03-24 18:00'
    WHERE studies.created_at < '2024-03-24 18:00'
    GROUP BY studies.id, studies.created_at
    HAVING count(*) FILTER (status IN ('MERGED', 'DELETED', 'COMPLETED')) = 0
)
SELECT
    study_id, client_id, modalities, current_status, created_at + to_minutes(limit_min) AS deadline,
    CAST(floor(epoch(deadline - TIMESTAMP '2024-03-24 18:00') / 60) AS BIGINT) AS minutes_left,
    CASE WHEN minutes_left < 0 THEN 'overdue' WHEN minutes_left < 30 THEN 'due_soon' ELSE 'on_track'
    END AS urgency
FROM pending
JOIN $timed_studies USING (study_id)
WHERE limit_min IS NOT NULL
