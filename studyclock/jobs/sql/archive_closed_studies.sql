WITH owned (table_name, key, study_id, time) AS (
    SELECT 'studies', id, id, created_at FROM studies
    UNION ALL SELECT 'study_statuses', id, study_fk, created_at FROM study_statuses
    UNION ALL SELECT 'reports', id, study_fk, created_at FROM reports
    UNION ALL SELECT 'ai_study_logs', id, study_fk, created_at FROM ai_study_logs
    UNION ALL
    SELECT 'client_tat_metrics', study_id, study_id, greatest(created_datetime, completed_datetime)
    FROM client_tat_metrics
    UNION ALL
    SELECT 'report_qcs', own.id, study_fk, own.created_at
    FROM report_qcs AS own LEFT JOIN reports ON reports.id = report_fk
    UNION ALL
    SELECT 'ai_model_responses', own.id, study_fk, own.created_at
    FROM ai_model_responses AS own LEFT JOIN reports ON reports.id = report_fk
),
archived AS (
    SELECT id FROM studies
    INTERSECT
    SELECT study_id FROM owned GROUP BY study_id HAVING max(time) < TIMESTAMP '2024-03-01'
    INTERSECT
    SELECT study_fk FROM study_statuses WHERE status IS NOT NULL GROUP BY study_fk
    HAVING last(status ORDER BY created_at, id) IN ('COMPLETED', 'MERGED', 'DELETED')
),
names AS (
    SELECT unnest([
        'studies', 'study_statuses', 'reports', 'report_qcs', 'ai_model_responses', 'ai_study_logs',
        'client_tat_metrics'
    ]) AS table_name
)
SELECT
    table_name, store, count(key) AS row_count, count(DISTINCT key) AS key_count,
    min(key) AS least_key, max(key) AS greatest_key
FROM (SELECT table_name, unnest(['live', 'archive']) AS store FROM names)
LEFT JOIN (
    SELECT table_name, key, if(archived.id IS NULL, 'live', 'archive') AS store
    FROM owned LEFT JOIN archived ON archived.id = study_id
) USING (table_name, store)
GROUP BY table_name, store
