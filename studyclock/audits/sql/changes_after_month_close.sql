SELECT
    month, client_id, count(*) AS studies,
    count(*) - count(*) FILTER (closed_at < month + INTERVAL 1 MONTH) AS open_at_close,
    count(*) FILTER (last_completed_at >= month + INTERVAL 1 MONTH) AS completed_late,
    count(*) FILTER (rejection_time >= month + INTERVAL 1 MONTH) AS rejected_late
FROM $timed_studies
JOIN $study_rejections USING (study_id)
LEFT JOIN $milestones USING (study_id)
GROUP BY month, client_id
