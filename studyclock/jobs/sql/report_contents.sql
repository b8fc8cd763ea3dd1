-- What each report holds, even if that is nothing.
WITH published AS (
    SELECT 1 AS position, study_id, date FROM $report_case_detail
    UNION ALL SELECT 2, study_id, date FROM $report_qc_reject
    UNION ALL SELECT 3, study_id, date FROM $report_pending_cases
    UNION ALL SELECT 4, study_id, date FROM $report_in_out
),
names (position, report) AS (
    VALUES (1, 'report_case_detail'), (2, 'report_qc_reject'), (3, 'report_pending_cases'),
        (4, 'report_in_out')
)
SELECT
    report, position, if(count(study_id) > 0, 'updated', 'skipped') AS status,
    count(study_id) AS row_count, count(DISTINCT study_id) AS study_count,
    min(date) AS first_date, max(date) AS last_date
FROM names
LEFT JOIN published USING (position)
GROUP BY report, position
