WITH compared AS (
    SELECT *, least(time, lead(time) OVER (PARTITION BY table_name ORDER BY id)) AS reached
    FROM (SELECT DISTINCT * FROM $dated_rows WHERE id IS NOT NULL)
),
arrivals AS (
    SELECT
        table_name,
        max(reached) OVER (PARTITION BY table_name ORDER BY id) AS mark,
        greatest(epoch(mark - time) / 60, 0) AS late
    FROM compared
)
SELECT
    table_name,
    CASE
        WHEN late < 60 THEN 'under_1h'
        WHEN late < 60 * 24 THEN 'under_1d'
        WHEN late < 60 * 24 * 7 THEN 'under_7d'
        ELSE 'later'
    END AS lateness,
    count(*) AS row_count, CAST(floor(max(late)) AS BIGINT) AS max_late_min,
    row_count / sum(row_count) OVER (PARTITION BY table_name) AS share
FROM arrivals
GROUP BY table_name, lateness
