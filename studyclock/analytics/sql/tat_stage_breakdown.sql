SELECT
    modalities, if(hour(first_assigned_at) BETWEEN 8 AND 19, '8AM - 8PM', '8PM - 8AM') AS timeframe,
    count(*) AS studies,
    avg(epoch(first_assigned_at - created_at)) / 60 AS mean_wait_min,
    avg(epoch(first_reported_at - first_assigned_at)) / 60 AS mean_read_min,
    avg(epoch(last_completed_at - first_reported_at)) / 60 AS mean_signoff_min,
    avg(epoch(last_completed_at - created_at)) / 60 AS mean_total_min
FROM studies
JOIN $milestones ON study_id = studies.id
WHERE first_assigned_at BETWEEN created_at AND first_reported_at
    AND first_reported_at <= last_completed_at
GROUP BY ALL
