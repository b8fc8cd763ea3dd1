SELECT
    checks.id AS qc_id, rejected.study_fk AS study_id, rejected.id AS report_id,
    checks.created_at AS rejected_at, answer.id AS next_report_id,
    CAST(floor(epoch(answer.created_at - checks.created_at) / 60) AS BIGINT) AS rework_min,
    answer.rad_fk = rejected.rad_fk AS same_reader
FROM report_qcs AS checks
JOIN reports AS rejected ON rejected.id = report_fk AND rejected.study_fk IS NOT NULL
LEFT JOIN reports AS answer
    ON answer.study_fk = rejected.study_fk
    AND answer.id <> rejected.id
    AND answer.created_at > checks.created_at
WHERE status IN ('REJECTED', 'EQC_REJECTED')
QUALIFY row_number() OVER (PARTITION BY checks.id ORDER BY answer.created_at, answer.id) = 1
