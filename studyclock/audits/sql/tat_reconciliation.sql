SELECT
    study_id, tat_min AS recorded_min,
    CAST(floor(epoch(last_completed_at - first_assigned_at) / 60) AS BIGINT) AS status_min,
    recorded_min - status_min AS gap_min,
    CASE
        WHEN recorded_min IS NULL THEN 'no_metric'
        WHEN status_min IS NULL THEN 'no_statuses'
        ELSE 'differs'
    END AS verdict
FROM $timed_studies
LEFT JOIN $milestones USING (study_id)
WHERE (recorded_min IS NULL) <> (status_min IS NULL) OR abs(gap_min) > 30
