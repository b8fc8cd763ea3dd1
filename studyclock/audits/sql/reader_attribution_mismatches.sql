SELECT
    study_id, client_id, last_reporter_id AS status_user_id, reader_id AS report_reader_id,
    if(last_reporter_id BETWEEN 101 AND 107, 'BIONIC', 'NON-BIONIC') AS reported_as,
    if(reader_id BETWEEN 101 AND 107, 'BIONIC', 'NON-BIONIC') AS out_report_type
FROM $timed_studies
LEFT JOIN $milestones USING (study_id)
LEFT JOIN $last_readers USING (study_id)
WHERE reported_as <> out_report_type
