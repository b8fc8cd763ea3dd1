WITH events AS (
    SELECT date_trunc('hour', created_at) AS start, false AS is_report, NULL AS rad_fk FROM studies
    UNION ALL SELECT date_trunc('hour', created_at), true, rad_fk FROM reports
),
active AS (
    SELECT start, lead(start) OVER (ORDER BY start) - INTERVAL 1 HOUR AS until
    FROM (SELECT DISTINCT start FROM events)
),
hourly AS (
    SELECT
        start, count(*) FILTER (NOT is_report) AS arrivals, count(*) FILTER (is_report) AS written,
        count(*) FILTER (rad_fk BETWEEN 101 AND 107) AS automated,
        count(DISTINCT rad_fk) FILTER (rad_fk NOT BETWEEN 101 AND 107) AS readers
    FROM (
        SELECT unnest(generate_series(
            start, if(until < start + INTERVAL 7 DAY, until, start), INTERVAL 1 HOUR
        )) AS start
        FROM active
    )
    LEFT JOIN events USING (start)
    GROUP BY start
)
SELECT
    CAST(isodow(start) AS INTEGER) AS weekday, CAST(hour(start) AS INTEGER) AS hour,
    count(*) AS weeks, avg(arrivals) AS mean_arrivals, avg(written) AS mean_reports,
    avg(automated) AS mean_automated_reports, avg(readers) AS mean_readers,
    sum(arrivals) / nullif(sum(readers), 0) AS arrivals_per_reader
FROM hourly
GROUP BY ALL
