WITH assigned AS (
    SELECT
        study_fk AS study_id, count(*) AS times,
        epoch(max(created_at) - min(created_at)) / 60 AS lost_min
    FROM $status_events
    WHERE status = 'ASSIGNED'
    GROUP BY study_fk
)
SELECT
    modalities, if(times >= 4, '4+', CAST(coalesce(times, 0) AS VARCHAR)) AS assignments,
    count(*) AS studies, count(tat_min) AS timed_studies,
    count(*) FILTER (tat_min > limit_min) AS breaches,
    breaches / nullif(timed_studies, 0) AS breach_rate, avg(lost_min) AS mean_lost_min
FROM $timed_studies
LEFT JOIN assigned USING (study_id)
GROUP BY modalities, assignments
