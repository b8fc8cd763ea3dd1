WITH documents (table_name, doc) AS (
    SELECT 'studies', to_json(studies) FROM studies
    UNION ALL SELECT 'study_statuses', to_json(study_statuses) FROM study_statuses
    UNION ALL SELECT 'reports', to_json(reports) FROM reports
    UNION ALL SELECT 'report_qcs', to_json(report_qcs) FROM report_qcs
    UNION ALL SELECT 'ai_model_responses', to_json(ai_model_responses) FROM ai_model_responses
    UNION ALL SELECT 'ai_study_logs', to_json(ai_study_logs) FROM ai_study_logs
    UNION ALL SELECT 'client_tat_metrics', to_json(client_tat_metrics) FROM client_tat_metrics
),
cells AS (
    SELECT
        table_name, column_name, data_type = 'VARCHAR' AS is_text, doc, doc ->> column_name AS value
    FROM information_schema.columns
    LEFT JOIN documents USING (table_name)
    WHERE table_name IN (
        'studies', 'study_statuses', 'reports', 'report_qcs', 'ai_model_responses', 'ai_study_logs',
        'client_tat_metrics'
    )
)
SELECT
    table_name, column_name, count(doc) AS row_count, count(doc) - count(value) AS null_count,
    CASE WHEN is_text THEN count(*) FILTER (trim(value, ' ') = '') END AS blank_count,
    count(DISTINCT value) AS distinct_count,
    CASE WHEN is_text THEN CAST(max(length(value)) AS INTEGER) END AS max_length
FROM cells
GROUP BY table_name, column_name, is_text
