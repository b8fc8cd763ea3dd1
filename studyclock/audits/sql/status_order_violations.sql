WITH events AS (
    SELECT
        log.*, studies.created_at AS arrived_at,
        count(*) FILTER (status = 'ASSIGNED') OVER so_far AS assignments,
        count(*) FILTER (status = 'REPORTED') OVER so_far AS reportings,
        min(log.created_at) FILTER (status IN ('MERGED', 'DELETED')) OVER so_far AS removed_at
    FROM (SELECT DISTINCT * FROM study_statuses) AS log
    JOIN studies ON studies.id = study_fk
    WINDOW so_far AS (PARTITION BY study_fk ORDER BY log.created_at)
),
broken AS (
    SELECT *, 'before_creation' AS rule FROM events WHERE created_at < arrived_at
    UNION ALL
    SELECT *, 'reported_unassigned' FROM events WHERE status = 'REPORTED' AND assignments = 0
    UNION ALL
    SELECT *, 'completed_unreported' FROM events WHERE status = 'COMPLETED' AND reportings = 0
    UNION ALL
    SELECT *, 'after_removal' FROM events WHERE created_at > removed_at
)
SELECT study_fk AS study_id, rule, count(*) AS row_count, min(created_at) AS first_at
FROM broken
GROUP BY ALL
