WITH arrivals AS (SELECT id, modalities, date_trunc('hour', created_at) AS hour_start FROM studies),
hours AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM arrivals
)
SELECT
    strftime(hour_start, '%Y-%m-%d %H:00:00') AS date_hour,
    if(hour(hour_start) BETWEEN 8 AND 19, '8AM - 8PM', '8PM - 8AM') AS timeframe,
    count(*) FILTER (modalities = 'XRAY') AS xray, count(*) FILTER (modalities = 'CT') AS ct,
    count(*) FILTER (modalities = 'MRI') AS mri, count(*) FILTER (modalities = 'NM') AS nm,
    count(id) - xray - ct - mri - nm AS other, count(id) AS total
FROM hours
LEFT JOIN arrivals USING (hour_start)
GROUP BY hour_start
