WITH timed AS (FROM $timed_studies WHERE client_id IS NOT NULL),
days AS (
    SELECT
        client_id,
        CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS day
    FROM timed
    GROUP BY client_id
)
SELECT
    days.client_id, day AS date, count(*) FILTER (timed.date = day) AS studies,
    count(tat_min) AS timed_7d, count(*) FILTER (tat_min > limit_min) AS breaches_7d,
    breaches_7d / nullif(timed_7d, 0) AS breach_rate_7d
FROM days
LEFT JOIN timed ON timed.client_id = days.client_id AND timed.date BETWEEN day - 6 AND day
GROUP BY days.client_id, day
