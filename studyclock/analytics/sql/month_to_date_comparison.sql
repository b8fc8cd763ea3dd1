WITH counted AS (
    SELECT
        client_id, client_name,
        count(*) FILTER (month = '2024-03-01') AS studies_now,
        count(*) FILTER (month = '2024-02-01') AS studies_before,
        count(*) FILTER (month = '2024-03-01' AND tat_min > limit_min) AS breaches_now,
        count(*) FILTER (month = '2024-02-01' AND tat_min > limit_min) AS breaches_before
    FROM $timed_studies
    JOIN client_sites ON client_sites.id = client_id
    WHERE month IN ('2024-02-01', '2024-03-01') AND day(date) <= 24
    GROUP BY ALL
)
SELECT
    *, (studies_now - studies_before) / nullif(studies_before, 0) AS growth,
    CAST(rank() OVER (ORDER BY studies_now - studies_before DESC) AS INTEGER) AS gain_rank
FROM counted
