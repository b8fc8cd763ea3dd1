WITH spans AS (
    SELECT client_fk AS client_id, created_at, closed_at
    FROM studies
    LEFT JOIN $milestones ON study_id = studies.id
    WHERE client_fk IS NOT NULL AND (closed_at IS NULL OR closed_at > created_at)
),
levels AS (
    SELECT *, CAST(sum(change) OVER (PARTITION BY client_id ORDER BY moment) AS BIGINT) AS level
    FROM (
        SELECT client_id, closed_at, created_at AS moment, 1 AS change FROM spans
        UNION ALL
        SELECT client_id, closed_at, closed_at, -1 FROM spans WHERE closed_at IS NOT NULL
    )
)
SELECT
    client_id, max(level) AS peak_open, first(moment ORDER BY level DESC, moment) AS peak_at,
    count(*) FILTER (closed_at IS NULL) AS still_open
FROM levels
GROUP BY client_id
