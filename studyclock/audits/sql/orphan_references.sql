WITH keys (reference, parent, given) AS (
    SELECT 'studies.client_fk', 'client_sites', list(client_fk) FROM studies
    UNION ALL SELECT 'study_statuses.study_fk', 'studies', list(study_fk) FROM study_statuses
    UNION ALL
    SELECT 'study_statuses.by_user_fk', 'ancillaries', list(by_user_fk) FROM study_statuses
    UNION ALL SELECT 'reports.study_fk', 'studies', list(study_fk) FROM reports
    UNION ALL SELECT 'reports.rad_fk', 'ancillaries', list(rad_fk) FROM reports
    UNION ALL SELECT 'report_qcs.report_fk', 'reports', list(report_fk) FROM report_qcs
    UNION ALL
    SELECT 'ai_model_responses.report_fk', 'reports', list(report_fk) FROM ai_model_responses
    UNION ALL SELECT 'ai_study_logs.study_fk', 'studies', list(study_fk) FROM ai_study_logs
    UNION ALL
    SELECT 'ai_study_logs.reason_fk', 'ai_skip_reasons', list(reason_fk) FROM ai_study_logs
    UNION ALL
    SELECT 'client_tat_metrics.study_id', 'studies', list(study_id) FROM client_tat_metrics
),
parents (parent, id) AS (
    SELECT 'studies', id FROM studies
    UNION ALL SELECT 'reports', id FROM reports
    UNION ALL SELECT 'client_sites', id FROM client_sites
    UNION ALL SELECT 'ancillaries', id FROM ancillaries
    UNION ALL SELECT 'ai_skip_reasons', id FROM ai_skip_reasons
),
orphans AS (
    SELECT reference, count(id) AS n, count(DISTINCT id) AS different, min(id) AS least_orphan
    FROM (SELECT reference, parent, unnest(given) AS id FROM keys)
    ANTI JOIN parents USING (parent, id)
    GROUP BY reference
)
SELECT
    reference, parent, coalesce(len(given), 0) AS row_count,
    coalesce(len(given) - list_count(given), 0) AS null_rows,
    coalesce(n, 0) AS orphan_rows, coalesce(different, 0) AS orphan_keys, least_orphan
FROM keys
LEFT JOIN orphans USING (reference)
