WITH known AS (
    SELECT closed_on, group_id, month, study_id, limit_min, max(tat_min) FILTER (
        completed_datetime < closed_on
    ) AS tat
    FROM $group_limits
    JOIN (SELECT make_date(2024, unnest([1, 2, 3, 4]), 1) AS closed_on) ON month < closed_on
    LEFT JOIN client_tat_metrics USING (study_id)
    GROUP BY ALL
),
figures AS (
    SELECT
        closed_on, group_id, month, count(*) AS cases, count(tat) AS timed,
        count(*) FILTER (tat > limit_min) AS late, sum(greatest(tat - limit_min, 0)) AS excess
    FROM known
    GROUP BY ALL
)
SELECT
    closed_on, group_id, month,
    if(month + INTERVAL 1 MONTH = closed_on, 'statement', 'adjustment') AS entry,
    cases - lag(cases, 1, 0) OVER closes AS studies,
    timed - lag(timed, 1, 0) OVER closes AS timed_studies,
    late - lag(late, 1, 0) OVER closes AS breaches,
    CAST(excess - lag(excess, 1, 0) OVER closes AS BIGINT) AS minutes_over
FROM figures
WINDOW closes AS (PARTITION BY group_id, month ORDER BY closed_on)
QUALIFY [studies, timed_studies, breaches, minutes_over] <> [0, 0, 0, 0]
