WITH judged AS (
    SELECT
        month, client_id, CAST(tat_min > limit_min AS INTEGER) AS breached,
        avg(breached) OVER (PARTITION BY month, limit_min, hour(created_at) BETWEEN 8 AND 19)
            AS rate
    FROM $timed_studies
    JOIN studies ON studies.id = study_id
    WHERE client_id IS NOT NULL AND breached IS NOT NULL
)
SELECT
    month, client_id, count(*) AS timed_studies, count(*) FILTER (breached = 1) AS breaches,
    sum(rate) AS expected_breaches,
    (breaches - expected_breaches) / nullif(sqrt(sum(rate * (1 - rate))), 0) AS z_score,
    CASE WHEN z_score > 3 THEN 'worse' WHEN z_score < -3 THEN 'better' ELSE 'as_expected' END
        AS verdict
FROM judged
GROUP BY month, client_id
