WITH checks AS (
    SELECT
        report_qcs.*, reports.study_fk, first_name || ' ' || last_name AS reader_name,
        status IN ('REJECTED', 'EQC_REJECTED') AS rejects
    FROM report_qcs
    JOIN reports ON reports.id = report_fk
    LEFT JOIN ancillaries ON ancillaries.id = rad_fk
)
SELECT
    studies.id AS study_id,
    count(*) FILTER (rejects) AS rejected_reports,
    count(*) FILTER (status = 'EQC_REJECTED') AS total_eqc_rejected_times,
    total_eqc_rejected_times > 0 AS eqc_rejects,
    max(checks.created_at) FILTER (rejects) AS rejection_time,
    first(reader_name ORDER BY checks.created_at DESC, checks.id DESC)
        FILTER (rejects AND reader_name IS NOT NULL) AS rejects_rad_name,
    max(name) AS qc_name
FROM studies
LEFT JOIN checks ON checks.study_fk = studies.id
GROUP BY studies.id
