WITH counted (table_name, rows_read, rows_stored, first_at, last_at) AS (
    SELECT 'studies', count(*), count(*), min(created_at), max(created_at) FROM studies
    UNION ALL
    SELECT 'reports', count(*), count(*), min(created_at), max(created_at) FROM reports
    UNION ALL
    SELECT 'study_statuses', count(*), count(DISTINCT id), min(created_at), max(created_at)
    FROM study_statuses
    UNION ALL
    SELECT 'report_qcs', count(*), count(DISTINCT id), min(created_at), max(created_at)
    FROM report_qcs
    UNION ALL
    SELECT 'ai_model_responses', count(*), count(DISTINCT id), min(created_at), max(created_at)
    FROM ai_model_responses
    UNION ALL
    SELECT 'ai_study_logs', count(*), count(DISTINCT id), min(created_at), max(created_at)
    FROM ai_study_logs
    UNION ALL
    SELECT 'client_tat_metrics', count(*), count(*), min(created_datetime), max(created_datetime)
    FROM client_tat_metrics
    UNION ALL SELECT 'client_sites', count(*), count(*), NULL, NULL FROM client_sites
    UNION ALL SELECT 'ancillaries', count(*), count(*), NULL, NULL FROM ancillaries
    UNION ALL SELECT 'ai_skip_reasons', count(*), count(*), NULL, NULL FROM ai_skip_reasons
    UNION ALL SELECT 'mod_studies', count(*), count(*), NULL, NULL FROM mod_studies
)
SELECT
    table_name, rows_read, rows_stored, rows_read - rows_stored AS repeats_dropped, first_at,
    last_at
FROM counted
