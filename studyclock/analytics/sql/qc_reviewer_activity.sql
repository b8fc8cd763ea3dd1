SELECT
    nullif(lower(trim(name, ' ')), '') AS reviewer,
    if(starts_with(status, 'EQC'), 'external', 'internal') AS stage,
    count(*) AS decisions, count(*) FILTER (ends_with(status, 'REJECTED')) AS rejections,
    rejections / decisions AS rejection_rate, count(DISTINCT rad_fk) AS readers,
    avg(epoch(checks.created_at - reports.created_at)) / 60 AS mean_delay_min
FROM (SELECT DISTINCT * FROM report_qcs) AS checks
LEFT JOIN reports ON reports.id = report_fk
WHERE status IN ('APPROVED', 'REJECTED', 'EQC_APPROVED', 'EQC_REJECTED')
GROUP BY reviewer, stage
