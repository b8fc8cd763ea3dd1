-- The time of every row of the growing tables, and its id if it has one.
SELECT 'studies' AS table_name, id, created_at AS time FROM studies
UNION ALL SELECT 'study_statuses', id, created_at FROM study_statuses
UNION ALL SELECT 'reports', id, created_at FROM reports
UNION ALL SELECT 'report_qcs', id, created_at FROM report_qcs
UNION ALL SELECT 'ai_model_responses', id, created_at FROM ai_model_responses
UNION ALL SELECT 'ai_study_logs', id, created_at FROM ai_study_logs
UNION ALL SELECT 'client_tat_metrics', NULL, created_datetime FROM client_tat_metrics
