WITH answers AS (
    SELECT
        report_fk AS id, last(label ORDER BY created_at, id) AS label,
        count(DISTINCT label) AS labels
    FROM $response_labels
    GROUP BY report_fk
)
SELECT
    coalesce(label, 'No Classification Found') AS classification,
    if(rad_fk BETWEEN 101 AND 107, 'BIONIC', 'NON-BIONIC') AS reader_type,
    count(*) AS reports, count(*) FILTER (labels >= 2) AS unstable,
    count(*) FILTER (is_checked) AS checked, count(*) FILTER (is_rejected) AS rejected,
    rejected / nullif(checked, 0) AS rejection_rate
FROM $judged_reports
LEFT JOIN answers USING (id)
GROUP BY classification, reader_type
