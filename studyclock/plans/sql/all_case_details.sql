-- The case detail rows of every study.
SELECT
    date, order_id, patient_id, study_id, client_id, client_name, patient_age, study_name, modality,
    report_type,
    if(last_reporter_id BETWEEN 101 AND 107, 'BIONIC', 'NON-BIONIC') AS reported_as,
    CAST(hour(created_datetime) AS INTEGER) AS hours,
    created_datetime AS activated_at, completed_datetime AS completed_at, tat_min, classification,
    true AS tat_applicable,
    strftime(created_datetime, '%Y-%m-%d %H:00:00') AS date_hour,
    CAST(EXISTS (FROM $tat_limits WHERE contains(modality, code) AND tat_min > minutes) AS INTEGER)
        AS reported_tat_breach,
    if(hours BETWEEN 8 AND 19, '8AM - 8PM', '8PM - 8AM') AS timeframe,
    study_link,
    if(
        patient_age IS NOT NULL
        AND coalesce(TRY_CAST(regexp_replace(patient_age, '[^0-9]', '', 'g') AS INTEGER), 0) < 15,
        'Pediatric', 'Elder'
    ) AS patient_type
FROM $labelled_studies
JOIN $study_latest_report USING (study_id)
LEFT JOIN $milestones USING (study_id)
LEFT JOIN client_tat_metrics USING (study_id)
LEFT JOIN client_sites ON client_sites.id = client_id
