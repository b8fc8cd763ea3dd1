-- Each report, and whether a check decided on it and whether one rejected it.
SELECT
    *,
    EXISTS (
        FROM report_qcs
        WHERE report_fk = reports.id
            AND status IN ('APPROVED', 'REJECTED', 'EQC_APPROVED', 'EQC_REJECTED')
    ) AS is_checked,
    EXISTS (
        FROM report_qcs WHERE report_fk = reports.id AND status IN ('REJECTED', 'EQC_REJECTED')
    ) AS is_rejected
FROM reports
