WITH pending AS (
    SELECT
        client_fk, studies.created_at,
        epoch(TIMESTAMP '2024-03-25' - studies.created_at) / 3600 AS age_hours,
        last(status ORDER BY log.created_at, log.id) AS status
    FROM studies
    LEFT JOIN $status_events AS log ON study_fk = studies.id AND log.created_at < '2024-03-25'
    WHERE studies.created_at < '2024-03-25'
    GROUP BY studies.id, client_fk, studies.created_at
    HAVING count(*) FILTER (log.status IN ('MERGED', 'DELETED', 'COMPLETED')) = 0
)
SELECT
    client_fk AS client_id, coalesce(status, 'NONE') AS current_status,
    CASE
        WHEN age_hours < 4 THEN 'under_4h'
        WHEN age_hours < 24 THEN 'under_1d'
        WHEN age_hours < 24 * 7 THEN 'under_7d'
        WHEN age_hours < 24 * 30 THEN 'under_30d'
        ELSE 'older'
    END AS age_band,
    count(*) AS studies, count(*) FILTER (created_at < '2024-03-01') AS earlier_month,
    min(created_at) AS oldest_at
FROM pending
GROUP BY ALL
