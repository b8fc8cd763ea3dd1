SELECT * EXCLUDE (first_date, last_date), 'Last Updated: 2024-03-24 18:00:00' AS stamp
FROM $report_contents
