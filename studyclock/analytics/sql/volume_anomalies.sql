WITH daily AS (
    SELECT client_fk AS client_id, CAST(created_at AS DATE) AS day, count(*) AS n
    FROM studies
    GROUP BY ALL
),
days AS (
    SELECT
        client_id,
        unnest(generate_series(min(day) + 28, (SELECT max(day) FROM daily), INTERVAL 1 DAY))::DATE
            AS date
    FROM daily
    WHERE client_id IS NOT NULL
    GROUP BY client_id
),
compared AS (
    SELECT
        days.client_id, date, coalesce(max(n) FILTER (day = date), 0) AS studies,
        coalesce(sum(n) FILTER (day < date), 0) / 4 AS expected
    FROM days
    JOIN daily ON daily.client_id = days.client_id AND date - day IN (0, 7, 14, 21, 28)
    GROUP BY days.client_id, date
)
SELECT
    *, if(studies > expected, 'surge', 'drop') AS direction,
    (studies - expected) / sqrt(expected + 1) AS score
FROM compared
WHERE (studies - expected) ** 2 > 9 * (expected + 1)
