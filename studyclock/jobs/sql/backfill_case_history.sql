SELECT
    CAST(date_trunc('month', date) AS DATE) AS month, client_id,
    count(*) AS row_count,
    count(DISTINCT study_id) AS study_count,
    count(*) FILTER (reported_tat_breach = 1) AS breach_rows,
    count(*) FILTER (report_type = 'BIONIC') AS expected_auto_rows,
    count(*) FILTER (reported_as = 'BIONIC') AS actual_auto_rows,
    count(*) FILTER (patient_type = 'Pediatric') AS pediatric_rows,
    count(*) FILTER (timeframe = '8PM - 8AM') AS night_rows,
    count(*) FILTER (classification = 'No Classification Found') AS unclassified_rows
FROM $all_case_details
GROUP BY ALL
