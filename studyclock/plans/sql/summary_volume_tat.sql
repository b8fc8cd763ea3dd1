SELECT
    client_id, date, modality, timeframe, client_name,
    count(*) AS case_rows, count(DISTINCT study_id) AS studies, count(tat_min) AS timed_rows,
    avg(tat_min) AS mean_tat_min, max(tat_min) AS max_tat_min,
    count(*) FILTER (reported_tat_breach = 1) AS breach_rows,
    1 - breach_rows / nullif(timed_rows, 0) AS within_limit_share
FROM $report_case_detail
GROUP BY client_id, date, modality, timeframe, client_name
