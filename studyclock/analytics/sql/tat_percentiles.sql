WITH groups AS (
    SELECT month, client_id, modalities, count(*) AS n, list(tat_min ORDER BY tat_min) AS tats
    FROM $timed_studies
    WHERE tat_min IS NOT NULL
    GROUP BY ALL
)
SELECT
    month, client_id, modalities, n AS timed_studies, tats[(50 * n + 99) // 100] AS p50_min,
    tats[(90 * n + 99) // 100] AS p90_min, tats[(99 * n + 99) // 100] AS p99_min, tats[n] AS max_min
FROM groups
