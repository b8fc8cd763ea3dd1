SELECT
    date, order_id, study_id, patient_id, client_id, client_name, study_name, patient_age, modality,
    report_type,
    CAST(hour(first_assigned_at) AS INTEGER) AS hours,
    if(hours BETWEEN 8 AND 19, '8AM - 8PM', '8PM - 8AM') AS timeframe,
    first_assigned_at AS activated_at, last_completed_at AS completed_at, tat_min, classification,
    rejects_rad_name, rejected_reports, rejection_time, qc_name, eqc_rejects, last_completed_rad,
    total_eqc_rejected_times, study_link, rejected_reports AS reject_count,
    rejected_reports AS rejection_frequency, last_completed_at AS last_reported_date,
    strftime(first_assigned_at, '%Y-%m-%d %H:00:00') AS date_hour
FROM $group_studies
JOIN $labelled_studies USING (study_id)
JOIN $study_latest_report USING (study_id)
JOIN $study_rejections USING (study_id)
LEFT JOIN $milestones USING (study_id)
LEFT JOIN client_tat_metrics USING (study_id)
