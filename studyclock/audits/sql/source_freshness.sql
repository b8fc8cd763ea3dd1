WITH ages AS (
    SELECT table_name, time, epoch(TIMESTAMP '2024-03-24 18:00:00' - time) AS seconds
    FROM unnest([
        'studies', 'study_statuses', 'reports', 'report_qcs', 'ai_model_responses',
        'ai_study_logs', 'client_tat_metrics'
    ]) AS names (table_name)
    LEFT JOIN $dated_rows USING (table_name)
)
SELECT
    table_name, max(time) FILTER (seconds >= 0) AS newest_at,
    CAST(floor(min(seconds) FILTER (seconds >= 0) / 60) AS BIGINT) AS lag_min,
    count(*) FILTER (floor(seconds / 86400) = 0) AS rows_24h,
    count(*) FILTER (floor(seconds / 86400) IN (7, 14, 21, 28)) / 4 AS usual_rows_24h,
    count(*) FILTER (seconds < 0) AS future_rows,
    CASE
        WHEN rows_24h = 0 THEN 'silent'
        WHEN rows_24h < usual_rows_24h / 2 THEN 'thin'
        ELSE 'ok'
    END AS verdict
FROM ages
GROUP BY table_name
