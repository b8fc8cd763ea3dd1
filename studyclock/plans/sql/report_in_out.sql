SELECT
    date, CAST(hour(first_assigned_at) AS INTEGER) AS hours, order_id, patient_id, study_id,
    client_id, client_name, patient_age, study_name, modality, organ, 'BIONIC' AS in_report_type,
    if(reader_id BETWEEN 101 AND 107, 'BIONIC', 'NON-BIONIC') AS out_report_type,
    if(reader_id BETWEEN 101 AND 107, 'True', 'False') AS "check",
    first_assigned_at AS activated_at, last_completed_at AS completed_at, tat_min,
    study_id AS study_id_dup, reason_id, study_link, reason,
    strftime(first_assigned_at, '%Y-%m-%d %H:00:00') AS date_hour
FROM $group_studies
JOIN $labelled_studies USING (study_id)
LEFT JOIN $milestones USING (study_id)
LEFT JOIN $last_readers USING (study_id)
LEFT JOIN $last_skip_reasons USING (study_id)
LEFT JOIN client_tat_metrics USING (study_id)
WHERE loosely_eligible
