SELECT
    study_id, count(*) AS row_count,
    count(DISTINCT (tat_min, created_datetime, completed_datetime)) AS version_count,
    min(tat_min) AS min_tat, max(tat_min) AS max_tat,
    CASE
        WHEN version_count = 1 THEN 'copies' WHEN min_tat <> max_tat THEN 'conflict' ELSE 'partial'
    END AS kind
FROM client_tat_metrics
GROUP BY study_id
HAVING count(*) > 1
