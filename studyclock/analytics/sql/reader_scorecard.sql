WITH scores AS (
    SELECT
        rad_fk AS reader_id, CAST(date_trunc('month', created_at) AS DATE) AS month,
        first_name || ' ' || last_name AS reader_name, rad_fk BETWEEN 101 AND 107 AS automated,
        count(*) AS reports, count(DISTINCT study_fk) AS studies,
        count(*) FILTER (is_checked) AS checked_reports,
        count(*) FILTER (is_rejected) AS rejected_reports
    FROM $judged_reports
    LEFT JOIN ancillaries ON ancillaries.id = rad_fk
    WHERE rad_fk IS NOT NULL
    GROUP BY ALL
)
SELECT
    *, rejected_reports / nullif(checked_reports, 0) AS rejection_rate,
    CAST(rank() OVER (PARTITION BY month ORDER BY reports DESC) AS INTEGER) AS volume_rank
FROM scores
