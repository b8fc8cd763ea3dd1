SELECT
    CAST(3 - grouping(month) - grouping(client_id) - grouping(modalities) AS INTEGER) AS level,
    month, client_id, modalities, count(*) AS studies, count(tat_min) AS timed_studies,
    count(*) FILTER (tat_min > limit_min) AS breaches, avg(tat_min) AS mean_tat_min
FROM $timed_studies
GROUP BY ROLLUP (month, client_id, modalities)
