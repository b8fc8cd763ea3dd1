-- Each study once, with its longest recorded turnaround and its limit.
SELECT
    id AS study_id, client_fk AS client_id, modalities, CAST(created_at AS DATE) AS date,
    CAST(date_trunc('month', created_at) AS DATE) AS month,
    (SELECT max(m.tat_min) FROM client_tat_metrics AS m WHERE m.study_id = studies.id) AS tat_min,
    (SELECT min(minutes) FROM $tat_limits WHERE contains(modalities, code)) AS limit_min
FROM studies
