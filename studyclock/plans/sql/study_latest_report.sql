WITH report AS (
    SELECT * FROM reports
    QUALIFY row_number() OVER (PARTITION BY study_fk ORDER BY created_at DESC, id DESC) = 1
),
response AS (
    SELECT * FROM $response_labels
    QUALIFY row_number() OVER (PARTITION BY report_fk ORDER BY created_at DESC, id DESC) = 1
)
SELECT
    studies.id AS study_id, report.id AS report_id, report.created_at AS reported_at,
    reader.reader_id AS rad_id, first_name || ' ' || last_name AS last_completed_rad,
    coalesce(response.label, 'No Classification Found') AS classification
FROM studies
LEFT JOIN report ON report.study_fk = studies.id
LEFT JOIN response ON response.report_fk = report.id
LEFT JOIN $last_readers AS reader ON reader.study_id = studies.id
LEFT JOIN ancillaries ON ancillaries.id = reader.reader_id
