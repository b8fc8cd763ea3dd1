SELECT
    date, study_id, client_id, client_name, order_id, patient_id, patient_age, study_name, modality,
    report_type, first_status_at AS activated_at, 'PENDING' AS status,
    if(hour(first_status_at) BETWEEN 8 AND 19, '8AM - 8PM', '8PM - 8AM') AS timeframe,
    CAST(hour(first_status_at) AS INTEGER) AS hours, study_link,
    strftime(first_status_at, '%Y-%m-%d %H:00:00') AS date_hour
FROM $group_studies
JOIN $labelled_studies USING (study_id)
LEFT JOIN $milestones USING (study_id)
WHERE closed_at IS NULL
