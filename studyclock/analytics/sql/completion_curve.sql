WITH ends AS (
    SELECT study_fk AS id, created_at AS ended_at, status = 'COMPLETED' AS is_event
    FROM study_statuses
    WHERE status IN ('COMPLETED', 'MERGED', 'DELETED') AND created_at < $as_of + 1
    QUALIFY row_number() OVER (PARTITION BY study_fk ORDER BY created_at, is_event DESC) = 1
),
watched AS (
    SELECT
        modalities, is_event,
        greatest(floor(epoch(coalesce(ended_at, $as_of + 1) - created_at) / 60), 0) AS duration
    FROM studies
    LEFT JOIN ends USING (id)
    WHERE created_at < $as_of + 1
),
life_table AS (
    SELECT DISTINCT
        modalities, duration,
        count(*) FILTER (is_event) OVER (PARTITION BY modalities, duration) AS completed,
        count(*) OVER (PARTITION BY modalities ORDER BY duration DESC) AS at_risk
    FROM watched
)
SELECT
    modalities, within_min, max(at_risk) AS studies,
    CAST(sum(if(duration <= within_min, completed, 0)) AS BIGINT) AS events,
    1 - product(if(duration <= within_min, 1 - completed / at_risk, 1)) AS completed_share
FROM (SELECT *, unnest([30, 60, 180, 240, 1440, 10080]) AS within_min FROM life_table)
GROUP BY modalities, within_min
