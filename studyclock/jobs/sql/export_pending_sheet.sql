SELECT
    1 + row_number() OVER (ORDER BY client_name, study_id) AS sheet_row,
    study_id, client_name, studies.order_id, studies.patient_id, studies.patient_age, created_at
FROM $report_pending_cases
JOIN studies ON studies.id = study_id
