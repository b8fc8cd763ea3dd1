SELECT
    client_fk AS client_id, studies.id AS study_id, CAST(created_at AS DATE) AS date, order_id,
    least(last_day(date), $as_of) AS as_of
FROM studies
JOIN client_sites ON client_sites.id = client_fk
LEFT JOIN $milestones AS milestones ON milestones.study_id = studies.id
WHERE closed_at IS NULL AND date BETWEEN date_trunc('month', $as_of) - INTERVAL 1 MONTH AND $as_of
QUALIFY last_day(date) = max(last_day(date)) OVER (PARTITION BY client_fk)
