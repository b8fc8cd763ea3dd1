WITH contents (table_name, id, content) AS (
    SELECT 'studies', id, to_json(t) FROM studies AS t
    UNION ALL SELECT 'study_statuses', id, to_json(t) FROM study_statuses AS t
    UNION ALL SELECT 'reports', id, to_json(t) FROM reports AS t
    UNION ALL SELECT 'report_qcs', id, to_json(t) FROM report_qcs AS t
    UNION ALL SELECT 'ai_model_responses', id, to_json(t) FROM ai_model_responses AS t
    UNION ALL SELECT 'ai_study_logs', id, to_json(t) FROM ai_study_logs AS t
    UNION ALL SELECT 'client_sites', id, to_json(t) FROM client_sites AS t
    UNION ALL SELECT 'ancillaries', id, to_json(t) FROM ancillaries AS t
    UNION ALL SELECT 'ai_skip_reasons', id, to_json(t) FROM ai_skip_reasons AS t
    UNION ALL SELECT 'mod_studies', id, to_json(t) FROM mod_studies AS t
),
ids AS (
    SELECT table_name, id, count(*) AS times, count(DISTINCT content) AS versions
    FROM contents
    GROUP BY ALL
),
names (table_name, is_log) AS (
    VALUES ('studies', false), ('study_statuses', true), ('reports', false), ('report_qcs', true),
        ('ai_model_responses', true), ('ai_study_logs', true), ('client_sites', false),
        ('ancillaries', false), ('ai_skip_reasons', false), ('mod_studies', false)
)
SELECT
    table_name, CAST(coalesce(sum(times), 0) AS BIGINT) AS row_count,
    CAST(coalesce(sum(times) FILTER (id IS NULL), 0) AS BIGINT) AS null_ids,
    count(id) FILTER (times > 1) AS repeated_ids,
    count(id) FILTER (versions > 1) AS conflicting_ids,
    null_ids = 0 AND conflicting_ids = 0 AND (is_log OR repeated_ids = 0) AS sound
FROM names
LEFT JOIN ids USING (table_name)
GROUP BY table_name, is_log
