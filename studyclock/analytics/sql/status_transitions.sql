WITH steps AS (
    SELECT
        study_fk, status AS from_status, lead(status) OVER in_order AS to_status,
        epoch(lead(created_at) OVER in_order - created_at) / 60 AS gap
    FROM $status_events
    WINDOW in_order AS (PARTITION BY study_fk ORDER BY created_at, id)
)
SELECT
    from_status, to_status, count(*) AS transitions, count(DISTINCT study_fk) AS studies,
    avg(gap) AS mean_min, max(gap) AS max_min,
    count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share
FROM steps
WHERE to_status IS NOT NULL
GROUP BY from_status, to_status
