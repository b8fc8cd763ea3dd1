WITH movements AS (
    SELECT date_trunc('hour', created_at) AS hour_start, 1 AS change FROM studies
    UNION ALL
    SELECT date_trunc('hour', greatest(created_at, closed_at)), -1
    FROM studies
    JOIN $milestones ON study_id = studies.id AND closed_at IS NOT NULL
),
hours AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM movements
)
SELECT
    hour_start, count(*) FILTER (change = 1) AS opened, count(*) FILTER (change = -1) AS closed,
    CAST(sum(sum(change)) OVER (ORDER BY hour_start) AS BIGINT) AS backlog
FROM hours
LEFT JOIN movements USING (hour_start)
GROUP BY hour_start
