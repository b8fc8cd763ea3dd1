WITH shifts AS (
    SELECT
        CAST(date_trunc('month', created_at) AS DATE) AS month, client_fk AS client_id,
        first_assigned_at,
        (SELECT min(created_datetime) FROM client_tat_metrics AS m WHERE m.study_id = id) AS fed_at,
        (hour(first_assigned_at) BETWEEN 8 AND 19) IS TRUE AS assigned_by_day,
        (hour(first_status_at) BETWEEN 8 AND 19) IS TRUE AS first_by_day
    FROM studies
    LEFT JOIN $milestones AS milestones ON milestones.study_id = id
)
SELECT
    month, client_id, count(*) AS studies,
    count(*) FILTER (((hour(fed_at) BETWEEN 8 AND 19) IS TRUE) <> assigned_by_day)
        AS feed_against_assignment,
    count(*) FILTER (first_by_day <> assigned_by_day) AS first_status_against_assignment,
    count(*) - count(fed_at) AS without_feed_time,
    count(*) - count(first_assigned_at) AS without_assignment
FROM shifts
GROUP BY ALL
